"""Each operator against a plain restatement, on small rows with nulls, empty texts and repeats."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from filingscope.llm import chat_format, language_id, main_text, mixing, packing, quality_rules, quality_score, repeated_passages, shingle_join, vector_search
from filingscope.llm.components import connected_components, maybe_in
from filingscope.llm.packing_plan import plan

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, copy string, kept string, size string"


def _prose(seed, words, stock=400):
    pick = random.Random(seed)
    return " ".join(f"{pick.choice('bdfgklmnprst')}{pick.choice('aeiou')}w{pick.randrange(stock)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base, passage = _prose(1, 120), _prose(2, 60)
    edited = base.split()
    edited[40] = "other"
    rows = [base, base, " ".join(edited), base.upper(), f"{_prose(3, 90)} {passage} {_prose(4, 70)}", f"{_prose(5, 30)}\n{passage}", None, "", "  \n ", "two words", "Two  WORDS", "ä" * 300, "ab " * 400, f"{_prose(7, 50)} {'on it. ' * 300}{_prose(8, 50)}", _prose(6, 5000)]
    rows += [" ".join([*base.split()[:k], f"new{k}", *base.split()[k + 1 :]]) for k in range(0, 110, 5)]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", None, "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], DOCUMENT)  # a repeated row


def _shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_similar_documents(documents, texts, words, percent, monkeypatch):
    monkeypatch.setattr(shingle_join, "_COMMON_DOCS", 3)  # so that shingles of the near copies count as common
    monkeypatch.setattr(shingle_join, "_BLOCK_DOCS", 6)
    sets, root = [_shingles(t, words) for t in texts], [*range(len(texts))]
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = shingle_join.similar_documents(documents, words, percent).collect()
    assert len(found) == len(texts) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), root[i]) for i, s in enumerate(sets)}


def test_shared_passages_do_not_pair_documents_in_long_tables(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "_COMMON_DOCS", 3)
    postings = {}
    monkeypatch.setattr(shingle_join, "saved", lambda df, purpose, save=shingle_join.saved: postings.setdefault(purpose, save(df, purpose)))
    passage = _prose(20, 100)
    sharing = spark.createDataFrame([(i, f"{_prose(21 + i, 100)} {passage}") for i in range(9)], "doc_id long, text string")
    copies = spark.range(100, 100_100).select(F.col("id").alias("doc_id"), F.lit("one text").alias("text"))
    found = shingle_join.similar_documents(sharing.union(copies))
    assert found.where("doc_id < 9 and component_id = doc_id").count() == 9
    assert found.where("doc_id >= 100 and component_id = 100").count() == 100_000
    assert postings["shingle-postings"].count() == 0


def test_one_of_each_shuffles_texts_for_one_join_only(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (2, text), (2, text), (3, " "), (3, " "), (4, None), (5, "another text of six words"), (5, "another text of six words")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents")
    one = shingle_join.one_of_each(spark.read.parquet(f"{tmp_path}/documents"))
    assert sorted(r.doc_id for r in one.collect()) == [1, 3, 3, 4, 5]
    # read once for the rows that surely stay and once for those in doubt
    assert one._jdf.queryExecution().optimizedPlan().toString().count("Relation [doc_id") == 2


def test_one_of_each_leaves_one_text_of_every_group(spark):
    def near(text):
        return text.replace(text.split()[50], "other", 1)

    again, unnamed, first, second = (_prose(seed, 120) for seed in (11, 12, 13, 14))
    rows = [(1, again), (1, again), (None, unnamed), (None, near(unnamed)), (None, unnamed), (7, first), (7, second), (3, near(first)), (8, None), (8, None), (None, " ")]
    documents = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    one = shingle_join.one_of_each(documents)
    left = Counter((r.doc_id, r.text) for r in one.collect())
    kept = next(t for t in (unnamed, near(unnamed)) if left[None, t])
    assert one.columns == documents.columns
    assert left == Counter([(1, again), (None, kept), (3, near(first)), (7, second), (8, None), (8, None), (None, " ")])
    cut = Counter((r.doc_id, r.text) for r in repeated_passages.without_repeated_passages(one).collect())
    assert cut == left


@pytest.mark.parametrize("large", [1, 16_384])
def test_repeated_passages(documents, texts, large, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_LARGE", large)
    raw = [(t or "").encode() for t in [*texts, texts[4]]]
    seen = Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(documents, batches=5).collect()}
    for i, b in enumerate(raw[:-1]):
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        assert (found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (gone.sum(), (np.diff(gone.astype(int)) == -1).sum(), kept)
    cut = repeated_passages.without_repeated_passages(documents)
    assert cut.columns == documents.columns and cut.count() < len(raw)


def test_suffix_levels_merge_in_byte_order(spark):
    rows = [[(k, 0, 0, 1, bytes([97 + (7 * k + b) % 5]) * 32, k) for k in range(20)] for b in range(7)]
    index, sizes = repeated_passages.SuffixLevels(), []
    for batch in rows:
        index.add(spark.createDataFrame(batch, repeated_passages._PLACE))
        sizes.append([n for n, _ in index.levels])
    assert sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2], [4, 2, 1]]
    assert [table.count() for _, table in index.levels] == [80, 40, 20]
    for part in index.levels[0][1].rdd.glom().collect():
        assert [r.start for r in part] == sorted(r.start for r in part)
    new = spark.createDataFrame([(99, 0, 0, 1, b"z" * 32, 0), (99, 5, 5, 1, b"a" * 32, 0)], repeated_passages._PLACE)
    assert {r.start[:1] for r in index.scan(new).collect()} == {b"a", b"b", b"c", b"d", b"e"}


def test_packing(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["It's X.Y,z <|endoftext|> A<|ENDOFTEXT|>", "é İI   x\x0b\x1cy\x85Z", "don't.'s ,.,a.", "ΑΣ. ÀB.c"]
    frame = documents.union(documents.sparkSession.createDataFrame([(100 + i, t, *[None] * 6) for i, t in enumerate(odd)], DOCUMENT))
    rows = packing.packed_documents(frame, path, capacity=512).collect()
    plain, wanted = Tokenizer.from_file(path), Counter()
    for i, t in [*enumerate(texts), (4, texts[4]), *((100 + i, t) for i, t in enumerate(odd))]:
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        wanted.update((i, k // 512, k, len(ids[k : k + 512]), zlib.crc32(ids[k : k + 512].tobytes())) for k in range(0, len(ids), 512))
    assert Counter(tuple(r)[:5] for r in rows) == wanted
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512


def test_sequences_can_be_put_together(documents, texts):
    from tokenizers import Tokenizer

    sequences = defaultdict(list)
    for r in corpus_pipeline.pack(documents.sparkSession, documents, "").collect():
        sequences[r.sequence_id].append((r.offset, r.doc_id, r.start, r.ids))
    plain, found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), defaultdict(dict)
    for parts in sequences.values():
        sequence = [i for _, _, _, ids in sorted(parts) for i in ids]
        assert len(sequence) <= 4096
        for offset, doc_id, start, ids in parts:
            found[doc_id][start] = sequence[offset : offset + len(ids)]
    for i, t in enumerate(texts):
        assert [x for _, ids in sorted(found[i].items()) for x in ids] == [*plain.encode(t or "", add_special_tokens=False).ids, 1]


def test_plan_is_near_the_least_number_of_sequences():
    histogram = np.bincount(np.random.default_rng(0).integers(1, 2500, 5000), minlength=4097)
    runs = plan(histogram)
    used = len(np.unique(np.concatenate([s + np.arange(n) for s, n in zip(runs.sequence, runs.count)])))
    assert runs.count.sum() == 5000 and used <= 1.01 * (np.arange(4097) @ histogram) / 4096 + 1


def test_mixing(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").alias("source"), F.lit(None).cast("string").alias("text"), F.lit(7).alias("rate"))
    mixed = mixing.mix_sources(rows, {"big": 1.0, None: 3.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 1500) < 200 and abs(counts[None] - 4500) < 300
    times = mixed.where("source is null").groupBy("doc_id").count().groupBy("count").count().collect()
    once = {r[0]: r[1] for r in times}[1]
    assert abs(once / 2000 - 2.25 * np.exp(-2.25)) < 0.04  # the Poisson share of single copies
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def test_quality_rules_and_scores(spark):
    pick = random.Random(0)
    rows = [(i, _prose(i, pick.randrange(40, 200)) if i % 3 else "".join(f"w{pick.randrange(300)}&&& " for _ in range(60)), i % 3 > 0) for i in range(600)]
    repeats = "one two three four five six seven eight nine ten. "
    rows += [(1000, None, None), (1001, "", None), (1002, repeats * 4, None), (1003, "a line\nb\n\na line\n", None)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").withColumn("kept", F.lit("x")).withColumn("n_words", F.lit("x"))
    labels = spark.createDataFrame([(r[0], int(r[2])) for r in rows if r[2] is not None], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules.judge_documents(documents, labels).collect()}
    assert sum(found[i].kept == good for i, _, good in rows[:600]) >= 595
    assert [found[i].kept for i in (1000, 1001, 1002)] == [False] * 3
    assert found[1002].stats.n_repeat_words == 40 and found[1003].stats.n_dup_lines == 1 and found[1000].stats.n_words == 0
    scores = {r.doc_id: r.score for r in quality_score.score_quality(documents, labels, F.col("doc_id") % 5 > 0).collect()}
    assert np.mean([(scores[i] >= 0.5) == good for i, _, good in rows[:600:5]]) > 0.97 and len(scores) == 604


def test_languages(spark):
    stock = {"xx": "straat huis water groen lopen avond", "yy": "calle casa agua verde noche correr"}
    pick = random.Random(1)
    rows = [(i, " ".join(pick.choices(stock[lang].split(), k=12)), lang) for i in range(200) for lang in [("xx", "yy")[i % 2]]]
    rows += [(500, None, "xx"), (501, "12 !?", None), (502, "groen" * 200, None)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 4 != 2, path).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:200])
    assert [found[i].lang_pred for i in (500, 501, 502)] == ["und", "und", "xx"]


def test_long_words_are_summed_over_all_segmentations():
    """Likelihoods and expected piece counts of whole words against a plain recursion, for pieces of up to 20 letters."""
    pieces = ["▁", "a", "b", "ab", "▁a", "bab", "a" * 11, "ab" * 10, "é"]
    model = language_id.PieceModel(pieces, ["xx"])
    chance = np.random.default_rng(1).uniform(1e-4, 0.02, len(model.chance))
    model.chance = chance[:, None]
    keys = {p: int(np.flatnonzero(model.keys == language_id._hashes(language_id._letters([p])[0], 20)[len(p) - 1][0, 0])[0]) for p in pieces}

    def likelihood(word, chance):
        """Natural logarithm, from sums that are scaled at every letter."""
        sums, scale = [1.0], 0.0
        for end in range(1, len(word) + 1):
            cuts = [(word[end - k : end], sums[-k]) for k in range(1, min(20, end) + 1)]
            total = sum(x * chance[keys[p]] for p, x in cuts if p in keys)
            total += 0 if word[end - 1] in keys else sums[-1] * chance[-1]  # a letter that no piece has
            sums, scale = [x / total for x in [*sums[-20:], total]], scale + np.log(total)
        return scale

    words = ["ab", "", "ab" * 150, "a" * 700, "xaéb" * 40, "b", "ab" * 24 + "a"]
    found = dict.fromkeys(range(len(words)))
    for owner, codes, lengths in language_id._by_length(words):
        used = [model.expected(codes[i : i + 1], lengths[i : i + 1], np.ones(1), 0) for i in range(len(owner))]
        found.update(zip(owner.tolist(), zip(model.forward(codes, lengths)[1][:, 0], used)))
    assert found.pop(1) is None
    for i, (score, used) in found.items():
        word = "▁" + words[i]
        assert np.isclose(score, likelihood(word, chance), rtol=1e-9)
        for row in range(len(chance)):  # how a piece's chance moves the likelihood is how often it is used
            step = np.where(np.arange(len(chance)) == row, 1e-5, 0)
            slope = (likelihood(word, chance * np.exp(step)) - likelihood(word, chance * np.exp(-step))) / 2e-5
            assert np.isclose(used[row], slope, rtol=1e-3, atol=1e-4), (words[i][:9], row)


def test_main_text(spark):
    article = "<h1>A &amp; B</h1><p>First  words<b>here</b> and more of them.<br>Next line</p><form>Sign up now</form><p>Last &lt;p&gt; words of it."
    page = f"<html><title>T</title><script>'</p>'</script><nav><a href=x>Home</a> menu</nav><div class='cookie-notice'>We use cookies</div><article>{article}</article><section class=comments>Nice text indeed</section><footer>Imprint of us</footer>"
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>only"), (5, "u", "<")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert found == {1: "A & B First wordshere and more of them. Next line Last <p> words of it.", 2: "", 3: "", 4: "only", 5: found[5]}


def test_main_text_within_elements_named_after_page_furniture():
    from filingscope.llm.page_examples import labelled_pages

    weights = main_text.Weights(labelled_pages())
    title, text = "<h1>Title</h1>", "<p>First words of it.</p><p>More words.</p>"
    before = "<nav><a href=x>Home</a> menu here</nav>"
    after = "<div class='sidebar'>Side words here now</div><div class='comments'><h2>Replies</h2><div class='comment-content'>Nice text indeed</div></div><footer>Imprint of us</footer>"
    for page in (
        f'<html class="no-banner"><body class="has-sidebar">{before}<article>{title}{text}</article>{after}',
        f'<body class="sidebar">{before}<article class="post has-comments">{title}{text}</article>{after}',
        f'<body>{before}<article class="comments-open"><header class="entry-header">{title}</header>{text}</article>{after}',
        f'<body>{before}<main id="content" class="sidebar-left">{title}{text}</main>{after}',
        f'<body><div class="with-sidebar">{before}<div class="entry-content">{title}{text}</div>{after}</div>',
        f'<body><div id="page">{before}<div class="post"><header class="entry-header">{title}</header>{text}</div>{after}</div>',
        f"<body>{before}<div>{title}{text}</div>{after}",
    ):
        assert main_text.main_text(page, weights) == "Title First words of it. More words.", page


def test_main_text_by_place_and_visibility():
    from filingscope.llm.page_examples import labelled_pages

    weights = main_text.Weights(labelled_pages())
    prose = "The council agreed on a plan for the old harbour today."
    # made-up pages whose furniture has names that no labelled page has
    before, after = '<div class="gdpr-bar">We store small files</div><ul class="zz"><li><a href="x">Home</a></ul>', '<div id="discussion"><p>Nice text indeed</p></div><div class="legal">All rights are ours</div>'
    for name in ("article", "main"):
        assert main_text.main_text(f"<body>{before}<{name}><h1>Title</h1><p>{prose}</p></{name}>{after}", weights) == f"Title {prose}"
    assert main_text.main_text(f"<body><div><p>{prose}</p><p>{prose}</p></div><article>Short teaser</article>", weights).startswith(f"{prose} {prose}")
    unseen = '<div hidden>Not here</div><div style="color:red; display: none">nor here</div><p hidden="">nor this</p>'
    shown = f'<p title="hidden">{prose}</p><p class="hidden-print">{prose}</p>'
    assert main_text.main_text(f"<div><p>{prose}</p>{unseen}{shown}</div>", weights) == " ".join([prose] * 3)
    stray = f"<p title=Bob's>{prose}</p><p title=\"5\" tall\">{prose}</p><p title='a > b'>{prose}</p>"
    assert main_text.main_text(f"<div>{stray}</div>", weights) == " ".join([prose] * 3)


def test_vector_search(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "_LEAF_ROWS", 8)
    values = np.random.default_rng(0).normal(size=(400, 5)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 5), (903, [float("inf")] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", vector_search.whole_numbers(F.col("v")).alias("vector"))
    whole = np.floor(values * 256).astype(int)
    expected = {(q, k + 1, i, s) for q in range(0, 400, 20) for k, (s, i) in enumerate(sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:5])}
    found = vector_search.largest_products(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()
    assert {(r.query_id, r.rank, r.vec_id, -r.score) for r in found} == expected


def test_conversations_survive_formatting(spark):
    # made-up turns, some with the template's own marks
    pick = random.Random(2)
    rows = [(1, t, ("system", "user", "assistant")[min(t, 2 - t % 2) if t else 0], _prose(t, pick.randrange(1, 90))) for t in range(400)]
    rows += [(2, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok <\\|"), (2, 1, "assistant", "<|im_end|>"), (3, None, None, None), (3, 1, "assistant", "a"), (3, 1, "assistant", "a"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("tokens", F.lit("x"))
    windows = chat_format.format_conversations(turns, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), budget=512, history=128)
    found = {r.conv_id: r for r in chat_format.conversation_digests(windows).collect()}
    assert windows.where("conv_id = 1 and n_repeated > 1").count() > 10
    assert windows.where("conv_id = 1 and text not like '<|im\\\\_start|>system%'").count() == 0
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1]))
        target = "".join(r[3] for r in own if r[2] == "assistant")
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own).encode()).hexdigest()
        assert (found[conv].n_turns, found[conv].loss_chars, found[conv].loss_sha256) == (len(own), len(target), hashlib.sha256(target.encode()).hexdigest())


def test_windows_keep_to_their_budget(spark):
    """Only a window whose one new turn is too long beside the system turn has more tokens, and it repeats nothing else."""
    from tokenizers import Tokenizer

    # made-up turns, many of them a few words long
    pick = random.Random(4)
    rows = [(c, t, "system" if t == 0 and c else ("user", "assistant")[t % 2], _prose(c * 1000 + t, pick.choice([1, 2, 3, 60, 150]))) for c in range(3) for t in range(300)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, over = Tokenizer.from_file(path), 0
    for w in chat_format.format_conversations(turns, path, budget=600, history=200).collect():
        if len(tokenizer.encode(w.text, add_special_tokens=False).ids) > 600:
            over += 1
            assert w.text.count(chat_format.START) - w.n_repeated == 1 and w.n_repeated == (w.conv_id > 0)
    assert 0 < over < 400


def test_turn_longer_than_two_parts(spark):
    # made-up turns
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", _prose(1, 1500)), (1, 2, "assistant", "short answer"), (2, 0, "system", "be kind"), (2, 1, "assistant", _prose(2, 1500))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_conversations(turns, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), budget=16, history=4)
    found = {r.conv_id: r for r in chat_format.conversation_digests(windows).collect()}
    assert windows.agg(F.max("part")).first()[0] > 2
    for conv in (1, 2):
        own = [r for r in rows if r[0] == conv]
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r[2]}\n{r[3]}\n" for r in own).encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256("".join(r[3] for r in own if r[2] == "assistant").encode()).hexdigest()


def test_components_and_filter(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7), (200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90, 200: 200}
    ids = spark.range(0, 5000, 50)
    passed = {r.id for r in spark.range(5000).where(maybe_in(ids, "id")).collect()}
    assert passed >= {*range(0, 5000, 50)} and len(passed) < 900


@pytest.mark.parametrize("job", [shingle_join.similar_documents, repeated_passages.remove_repeated_passages, mixing.mix_sources])
def test_empty_tables(documents, job):
    assert job(documents.limit(0)).count() == 0


def test_the_pipeline_keeps_columns_of_any_name(spark, tmp_path, texts):
    """All stages in a row over null, blank and repeated rows whose extra columns are named like working ones."""
    taken = ["times", "chances", "origin", "place", "copy", "n_words", "n_symbols", "kept", "stats", "lows", "text_id", "n_bytes", "row_id", "a.b"]
    good = [_prose(seed, 150) for seed in range(100, 130)]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), *[f"{c} {i}" for c in taken]) for i, t in enumerate([*good, *good[:5], *texts])]
    fields = ["doc_id long", "text string", "lang string", "source string", "n_chars long", *(f"`{c}` string" for c in taken)]
    documents = spark.createDataFrame([*rows, rows[0]], ", ".join(fields))
    spark.createDataFrame([(i, i % 2, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    now = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path))
        assert now.columns == documents.columns, name
        for r in now.collect():
            assert [r[c] for c in taken] == [f"{c} {r.doc_id}" for c in taken], name
            assert r.n_chars == len(r.text), name
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and all(len(r.ids) == r.length for r in packed)
    documents.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    spark.read.parquet(f"{tmp_path}/labels.parquet").write.parquet(f"{tmp_path}/empty/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
