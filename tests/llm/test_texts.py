"""Operators that work on one text at a time, against the tokenizer libraries, plain versions and held-out texts."""

import os
import random
from collections import Counter
from zlib import crc32

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from cartonyard.llm import decontaminate, language_id, quality, toxicity
from cartonyard.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, vocabulary
from cartonyard.llm.main_text import main_text
from cartonyard.llm.shared import read_bytes
from cartonyard.llm.token_counts import token_count

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def odd_texts():
    random_ = random.Random(5)
    signs = "aab bcththe  \n\t▁ \x00\x1c\x85 éß漢字🙂'sll123٣<s></s>#"
    made = ["".join(random_.choice(signs) for _ in range(random_.randrange(40))) for _ in range(300)]
    return [None, "", " ", "  a  b ", "ab" * 30_000, "the cat " * 5000, *made, *made[:20]]


@pytest.fixture(scope="module")
def odd_rows(spark, odd_texts):
    return spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string").repartition(3)


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(spark, odd_rows, odd_texts):
    bpe = ByteBpe(spark, RANKS)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=vocabulary(read_bytes(RANKS), SPLIT_PATTERN).ranks)
    got = odd_rows.withColumn("ids", bpe.encode("text")).withColumn("back", bpe.decode("ids")).collect()
    assert len(got) == len(odd_texts)
    for row in got:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_ids_that_are_used_twice_are_encoded_once(spark):
    bpe = ByteBpe(spark, RANKS)
    ids = spark.createDataFrame([("one text",)], "text string").select(bpe.encode("text").alias("ids"))
    used = ids.select(F.size("ids"), F.array_join(F.col("ids").cast("array<string>"), " "), bpe.decode("ids"))
    assert used._jdf.queryExecution().optimizedPlan().toString().count("encoded(") == 1


def test_a_task_leaves_no_learnt_pieces_in_its_worker(spark, odd_rows):
    bpe = ByteBpe(spark, RANKS)
    rank_file, pattern = bpe.rank_file, bpe.pattern

    @F.arrow_udf("long")
    def held(ids: pa.Array) -> pa.Array:
        return pa.array([len(vocabulary(rank_file.value, pattern))] * len(ids), pa.int64())

    assert odd_rows.select(bpe.encode("text").alias("ids")).where("size(ids) > 0").count() > 0
    assert {row[0] for row in odd_rows.select(held("doc_id")).collect()} == {0}


def test_token_counts_equal_the_library(spark, odd_rows):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for row in odd_rows.withColumn("n", token_count(spark, "text", PIECES)).collect():
        assert row.n == len(library.encode(row.text or ""))


def test_languages_of_held_out_texts(spark):
    # made-up languages: syllables of their own
    random_, syllables = random.Random(1), {"xx": ["ka", "to", "mi"], "yy": ["schu", "ben", "dorf"]}
    rows = [(i, "".join(random_.choice(syllables[lang]) + random_.choice(["", " "]) for _ in range(random_.randrange(3, 60))), lang)
            for i in range(120) for lang in syllables]
    docs = spark.createDataFrame([*rows, (500, None, "xx"), (501, "12 !", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 80"), "text", "lang", "doc_id")
    found = docs.where("doc_id >= 80").select("lang", "doc_id", language_id.language(docs, model, "text").alias("p")).collect()
    assert all(0 <= row.p.score <= 1 and row.p.lang == ("und" if row.doc_id >= 500 else row.lang) for row in found)
    assert language_id.fit_languages(docs.limit(0), "text", "lang", "doc_id") is None


def test_many_languages_and_texts_of_marks_only(spark):
    # made-up languages, each with a letter of its own
    rows = [(i, f"{chr(0x4E00 + i % 230)} " * 5, f"l{i % 230}") for i in range(460)]
    docs = spark.createDataFrame([*rows, (900, "\u0301\u0300 \u0301", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs, "text", "lang", "doc_id", most_rows=460)
    assert len(model.labels) > 200
    found = docs.where("doc_id = 900").select(language_id.language(docs, model, "text").alias("p")).first().p
    assert tuple(found) == ("und", 0.0)


def test_base_statistics_equal_a_plain_count():
    random_ = random.Random(2)
    for _ in range(300):
        text = "".join(random_.choice(["a", "b", "c#", " ", " ", "\n", "é", " "]) for _ in range(random_.randrange(60)))
        words = [w for w in text.translate({ord(c): " " for c in "\t\n\v\f\r"}).split(" ") if w]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        assert quality.base_statistics(text) == (len(words), sum(map(len, words)), text.count("#"),
                                                 len(lines) - len(set(lines)), len(covered))


def test_texts_unlike_their_language_diverge(spark):
    random_ = random.Random(3)
    common, rare = ["the", "of", "and", "to"], ["".join(random_.choice("abcdefgh") for _ in range(7)) for _ in range(900)]
    plain = [" ".join(random_.choice(common if random_.random() < 0.5 else rare) for _ in range(120)) for _ in range(60)]
    junk = [" | ".join(random_.choice(rare) for _ in range(120)), None, "short"]
    docs = spark.createDataFrame(list(enumerate(plain + junk)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    references = quality.language_references(docs, "text", "lang")
    found = docs.select("doc_id", quality.diverges(quality.text_quality(docs, references, "text")).alias("far")).collect()
    assert {row.doc_id for row in found if row.far} == {60}


def test_rare_words_of_a_batch_count():
    text = " ".join(["often"] * 30_000 + ["once"])
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    rows = [row for found in quality._histograms([batch]) for row in found.to_pylist()]
    assert {row["name"]: row["n"] for row in rows if row["part"] == "word"} == {b"often": 30_000, b"once": 1}


def test_texts_are_judged_by_the_nearest_language_or_not_at_all(spark):
    # made-up languages: one of words with spaces, two of long runs without
    random_ = random.Random(8)
    run = lambda signs: "".join(random_.choice(signs) for _ in range(40))
    plain = [" ".join(random_.choice(["the", "of", "and", run("abcdefgh")[:7]]) for _ in range(120)) for _ in range(40)]
    runs = [" ".join(["和" if random_.random() < 0.3 else run("漢字仮名交文") for _ in range(90)]) for _ in range(40)]
    mixed = " ".join(["the", *(run("漢字仮名交文") for _ in range(12))])
    rows = [*((text, "en") for text in plain), *((text, "xx") for text in runs), (mixed, "xx"), (runs[0], "yy"), (runs[0], None)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    references = quality.language_references(docs, "text", "lang")
    found = docs.where("doc_id >= 80").select("doc_id", quality.text_quality(docs, references, "text", "lang").alias("q"))
    assert [row.q.nearest for row in found.orderBy("doc_id").collect()] == ["xx", None, "xx"]
    assert not found.where(quality.diverges(F.col("q"))).count()


def test_toxicity_reaches_unseen_misspellings(spark):
    # invented insults stand for toxic words
    random_ = random.Random(4)
    words = ["".join(random_.choice("aeiourtns") for _ in range(5)) for _ in range(300)]
    rows = []
    for i in range(400):
        text = [random_.choice(words) for _ in range(30)]
        if i % 4 == 0:
            text[3:5] = random_.sample(["blorgface", "blorghead", "wumpkin"], 2)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 300"), "text", "toxic", "doc_id")
    scores = docs.where("doc_id >= 300").select("toxic", toxicity.toxicity(docs, model, "text").alias("s")).collect()
    assert all(0 <= row.s <= 1 for row in scores)
    assert sum((row.s >= 0.3) == (row.toxic == 1) for row in scores if row.toxic is not None) >= 97
    clean = " ".join(words[:30])
    assert model.score(clean + " blorgfacce wumpkinn") > 0.3 > model.score(clean)


@pytest.mark.parametrize("length", [1, 98, 150, 997, 998, 999, 1999, 2001, 5003])
def test_all_of_a_long_run_counts_for_toxicity(length):
    random_ = random.Random(length)
    word = "".join(random_.choice("กขคงจ字漢ab") for _ in range(length))
    marked = f"<{word}>"
    grams = [marked[at : at + n] for n in (3, 4, 5) for at in range(len(marked) - n + 1)]
    assert sorted(toxicity.subwords(word)) == sorted(crc32(gram.encode()) % toxicity.BUCKETS for gram in [*grams, marked])


def test_benchmark_items_inside_long_documents(spark):
    random_ = random.Random(6)
    words = ["".join(random_.choice("abcdefghij") for _ in range(4)) for _ in range(500)]
    said = lambda n: [random_.choice(words) for _ in range(n)]
    items = [said(n) for n in (5, 6, 12, 20, 40, 90)] + [said(3), []]
    texts = [said(random_.randrange(1, 3000)) for _ in range(60)]
    for at in range(0, 60, 2):
        item = list(items[at // 2 % 6])
        if at % 4 == 0 and len(item) > 30:
            item[0] = "changed"
        place = random_.randrange(len(texts[at]) + 1)
        texts[at][place:place] = item
    docs = spark.createDataFrame([*((i, " ".join(t).title()) for i, t in enumerate(texts)), (99, None), (98, "")], "doc_id long, text string")
    bench = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (50, None)], "item_id long, text string")
    sets = [decontaminate.shingles(t, 5) for t in items]
    want = {(d, i) for d, t in enumerate(texts) for i, s in enumerate(sets)
            if s and len(s & decontaminate.shingles(t, 5)) >= 0.8 * len(s)}
    got = decontaminate.contained_items(docs, bench)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and len(want) >= 30
    blocks = decontaminate.contained_items(docs, bench, block_bytes=300)
    assert {(r.doc_id, r.item_id) for r in blocks.collect()} == want
    kept = {r.doc_id for r in decontaminate.without_items(docs, bench).collect()}
    assert kept == {*range(60), 98, 99} - {d for d, _ in want}


def test_main_text_of_pages(spark):
    menu = '<div>Home and all the other pages of this site, in one long line</div>'
    pages = [
        ("http://a.example/1", '<nav>menu</nav><!-- x --><div class="ad">buy</div><article><h1>A &amp; B</h1><p>one<br>two\n three'
         '<script>var t="</p>"</script><div class="comments">first!</div><p>fo<b>ur</b></article><footer>f</footer>', "A & B one two three four"),
        ("http://b.example/1", f"<body>{menu}<p>Only here.</p>", "Only here."),
        ("http://b.example/2", f"<body>{menu}<p>And here.</p>", "And here."),
        ("http://c.example/2", f"<body>{menu}", "Home and all the other pages of this site, in one long line"),
        *[(f"http://d.example/{i}", f"<p>{menu[5:-6]}<p>Verse.<p>{menu[5:-6]}", f"{menu[5:-6]} Verse. {menu[5:-6]}") for i in (1, 2)],
        ("x", '<div class="content has-sidebar"><article><p>One</p></article></div>', "One"),
        ("x", '<article class="post comments-open"><p>One</p><div class="ad-slot">buy</div></article>', "One"),
        ("x", "<article><p title=it's>One</p><p>Two isn't lost</p></article>", "One Two isn't lost"),
        ("x", '<div class="sidebar"><article><p>All</p><nav>menu</nav></article></div>', "All"),
        ("x", '<article><p>Text</p></article><div class="comments"><article>first!</article></div>', "Text"),
        ("x", '<article><p title="a > b">Text</p></article>' + "<p a=" * 50, "Text"),
        ("http://e.example/1", f"<body>{menu}<article><p>Marked.</article>", "Marked."),
        ("http://e.example/2", f"<body>{menu}<p>Not marked.</p>", "Not marked."),
        (None, None, ""), ("x", "", ""), ("x", "<article", "<article")]
    df = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string, want string")
    rows = main_text(df).collect()
    assert len(rows) == len(pages)
    assert [(r.page_id, r.main_text) for r in rows if r.main_text != r.want] == []
    assert main_text(df.limit(0)).collect() == []
