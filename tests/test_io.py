import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T


def test_token_list_json_roundtrip(spark):
    df = spark.createDataFrame([(["a", 'q"uote', "long-term", "-"],), ([],)], "tokens array<string>")
    back = df.select("tokens", F.from_json(F.to_json("tokens"), "array<string>").alias("b")).collect()
    assert all(r["tokens"] == r["b"] for r in back)


def test_read_filing_tree_from_folder(spark):
    import os

    from filingscope.sources.filings import read_filing_tree, read_filings

    root = tempfile.mkdtemp(prefix="filingscope-tree-")
    os.makedirs(os.path.join(root, "edgar", "2024"))
    # Made-up filing files: one with CR LF line ends, one that is not a text file.
    with open(os.path.join(root, "edgar", "2024", "a_0000000042.txt"), "w", newline="") as f:
        f.write("CONFORMED SUBMISSION TYPE:\t10-K\r\nbody\r\n")
    with open(os.path.join(root, "edgar", "2024", "a_0000000042.htm"), "w") as f:
        f.write("<html/>")
    tree = read_filing_tree(spark, root)
    rows = read_filings(tree).collect()
    assert [(r["path"], r["file_name"], r["content"]) for r in rows] == [
        ("edgar/2024/a_0000000042.txt", "a_0000000042.txt", "CONFORMED SUBMISSION TYPE:\t10-K\nbody\n")
    ]
    assert rows[0]["modified_at"] is not None
