"""Operators that learn from a whole corpus or all vectors, against plain versions."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from cartonyard.llm import centroids, queries
from cartonyard.llm.alignment import Alignment
from cartonyard.llm.class_model import fit_class_model, text_scores

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    random_ = random.Random(5)
    signs = "aab bcththe  \n\t▁ \x00\x1c\x85 éß漢字🙂'sll123٣<s></s>#"
    made = ["".join(random_.choice(signs) for _ in range(random_.randrange(60))) for _ in range(200)]
    return [None, "", " ", "  a  b ", "<|endoftext|>", "The CAT " * 4000, *made, *made[:20]]


@pytest.fixture(scope="module")
def rows(spark, texts):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, lm string").repartition(3)


def plain_alignment(texts):
    """Each text's groups of ids, by comparing the places where tokens end."""
    a, b = tokenizers.Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    level = tokenizers.decoders.ByteLevel()
    plain = {chr(c): bytes([c]) for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    others = iter(range(256, 512))
    plain |= {chr(next(others)): bytes([c]) for c in range(256) if bytes([c]) not in plain.values()}
    assert level.decode(["Ġa"]) == " a" and plain["Ġ"] == b" "
    for text in texts:
        found = []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids
            found.append([(i, b"".join(plain[sign] for sign in a.id_to_token(i))) for i in ids])
            found.append([(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                          for i in b.encode(text)])
        if not text or any(b"".join(raw for _, raw in side) != (" " + text).encode() for side in found):
            yield []
            continue
        ends = []
        for side in found:
            at = np.cumsum([len(raw) for _, raw in side]).tolist()
            ends.append(dict(zip(at, range(1, len(at) + 1))))
        groups, start = [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            stop = ends[0][end], ends[1][end]
            groups.append(tuple([i for i, _ in side[lo:hi]] for side, lo, hi in zip(found, start, stop)))
            start = stop
        yield groups


def test_alignment_equals_a_plain_one(spark, rows, texts):
    pair = Alignment(spark, BYTES, PIECES)
    found = rows.select("doc_id", pair.align("text").alias("t")).select("doc_id", "t.*").cache()
    links = pair.links(found)
    got = {row.doc_id: row for row in found.select("*", pair.support(links, "exact", "irregular").alias("s")).collect()}
    want = list(plain_alignment(texts))
    times = Counter((a[-1], b[-1]) for groups in want for a, b in groups)
    most = Counter()
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    assert {(row.a_id, row.b_id): row.links for row in links.collect()} == times
    assert len(got) == len(texts) and 100 < sum(map(bool, want)) < len(texts) - 5
    for at, groups in enumerate(want):
        row, counts = got[at], [times[a[-1], b[-1]] for a, b in groups]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert len(row.exact) + len(row.irregular) == len(groups)
        assert tuple(row.s) == (sum(n == most[b[-1]] for n, (_, b) in zip(counts, groups)), sum(counts))


def test_alignment_of_an_empty_table(spark, rows):
    pair = Alignment(spark, BYTES, PIECES)
    found = rows.limit(0).select(pair.align("text").alias("t")).select("t.*")
    assert found.select(pair.support(pair.links(found), "exact", "irregular")).collect() == []


def plain_clusters(vectors, start, rounds):
    middles = [list(middle) for middle in start]
    near = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, middle)), i) for i, middle in enumerate(middles))
    for _ in range(rounds):
        held = {}
        for x in vectors:
            held.setdefault(near(x)[1], []).append(x)
        for i, group in held.items():
            middles[i] = [sum(side) // len(group) for side in zip(*group)]
    return [near(x) for x in vectors], middles


@pytest.mark.parametrize("width, spread", [(3, 60), (2, 4), (5, 10**7)])
def test_clusters_equal_those_of_all_comparisons(spark, width, spread):
    random_ = random.Random(width)
    vectors = [[random_.randrange(-spread, spread) for _ in range(width)] for _ in range(600)] + [[1] * width] * 300
    start = vectors[:12] + [vectors[0], [9 * spread // 8] * width]  # one twice, one far off
    df = spark.createDataFrame([(i, x, None) for i, x in enumerate(vectors)], "id long, x array<long>, keys string").repartition(5)
    found, middles = centroids.cluster_vectors(df, "id", "x", start, 4)
    want, want_middles = plain_clusters(vectors, start, 4)
    assert middles == want_middles
    assert sorted(tuple(row) for row in found.collect()) == [(i, cluster, far) for i, (far, cluster) in enumerate(want)]
    assert centroids.cluster_vectors(df.limit(0), "id", "x", [], 4)[0].collect() == []
    assert centroids.cluster_vectors(df.limit(0), "id", "x", start, 1)[0].collect() == []


def test_points_along_the_curve_are_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = centroids.hilbert_order(cells, 3)
    line = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == 512 and (np.abs(np.diff(line, axis=0)).sum(1) == 1).all()


def test_boxes_leave_out_far_centroids():
    middles = np.array([[0, 0], [100, 0], [0, 100], [10, 0]])
    assert centroids.candidates(np.array([-2, -2]), np.array([2, 2]), middles).tolist() == [0]
    assert centroids.candidates(np.array([2, -2]), np.array([8, 2]), middles).tolist() == [0, 3]


def test_embeddings_that_are_odd_are_left_out(spark, scratch):
    random_ = random.Random(1)
    rows = [(i, [random_.uniform(-1, 1) for _ in range(64)]) for i in range(90)]
    odd = [(100, None), (101, []), (102, [0.5] * 63), (103, [0.5] * 63 + [None]), (104, [float("nan")] * 64), (105, [0.1] * 63 + [float("inf")])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").write.parquet(scratch + "/embeddings.parquet")
    vectors = {i: [math.floor(256 * x) for x in vector] for i, vector in rows}
    first = sorted(vectors, key=lambda i: hashlib.sha256(b"2:%d" % i).hexdigest())[:40]
    want, middles = plain_clusters(list(vectors.values()), [vectors[i] for i in first], 5)
    got = {row.vec_id: row for row in queries.embedding_clusters(spark, scratch).collect()}
    assert got.keys() == vectors.keys()
    for i, (far, cluster) in zip(vectors, want):
        assert (got[i].cluster, got[i].distance) == (cluster, far)
        assert got[i].inertia == sum(n for n, _ in want) and got[i].cluster_inertia == sum(n for n, c in want if c == cluster)
        assert got[i].centroid_sha256 == hashlib.sha256(",".join(map(str, middles[cluster])).encode()).hexdigest()


def plain_words(text):
    return [*(text or "").encode().lower().split(), b""]


def test_single_word_scores_equal_a_plain_count(spark, rows, texts):
    learnt = [text for i, text in enumerate(texts) if i % 3]
    model, words = fit_class_model(rows.where("doc_id % 3 <> 0"), "text", classes=6, turns=3)
    times = Counter(word for text in learnt for word in plain_words(text))
    assert (model.tokens, model.words) == (sum(times.values()), len(times))
    got = text_scores(rows, "text", model, words).select("row.doc_id", "lm").collect()
    assert len(got) == len(texts)
    for row in got:
        tokens = plain_words(texts[row.doc_id])
        base = sum(math.log10((times[word] + 0.1) / (model.tokens + 0.1 * (model.words + 1))) for word in tokens)
        assert (row.lm.n_tokens, row.lm.n_known) == (len(tokens), sum(times[word] > 0 for word in tokens))
        assert row.lm.base_score == pytest.approx(base) and row.lm.score < 0


def test_classes_find_the_order_of_words(spark, monkeypatch):
    # a made-up language: each word of one kind is followed by one of the next kind
    random_ = random.Random(2)
    kinds = [[f"{kind}{i}" for i in range(40)] for kind in "abcd"]
    made = [" ".join(random_.choice(kinds[(at + i) % 4]) for at in range(30)) for i in range(400)]
    df = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    learnt = df.where("doc_id < 300")
    model, words = fit_class_model(learnt, "text", classes=5, turns=20)
    found = text_scores(df.where("doc_id >= 300"), "text", model, words).agg(F.sum("lm.score"), F.sum("lm.base_score"), F.sum("lm.n_tokens")).first()
    assert (found[0] - found[1]) / found[2] > 0.4  # knowing the kind makes a word about four times as likely
    # the probabilities of all words after a word, and of an unseen one in each class, add up to one
    steps, inside = 10**model.steps, 10**model.inside
    size = np.bincount(model.classes, np.append(model.counts + 0.1, np.zeros(len(model.classes) - len(model.counts))), 5)
    assert steps @ ((size + 0.1) / inside) == pytest.approx(np.ones(5))

    monkeypatch.setattr("cartonyard.llm.class_model.LEAST_SHARE", 0.005)  # now most words are rare
    monkeypatch.setattr("cartonyard.llm.class_model.ITEM_SHARE", 0.01)
    model, words = fit_class_model(learnt, "text", classes=5, turns=20)
    assert len(model.counts) < 150
    rare = text_scores(df.where("doc_id >= 300"), "text", model, words).agg(F.sum("lm.score"), F.sum("lm.base_score")).first()
    assert rare[1] == pytest.approx(found[1])


def test_language_model_of_no_texts(spark, rows):
    model, words = fit_class_model(rows.limit(0), "text")
    scores = text_scores(rows, "text", model, words).select("lm.*").collect()
    assert all(row.n_known == 0 and row.base_score == pytest.approx(0) and math.isfinite(row.score) for row in scores)
    assert text_scores(rows.limit(0), "text", model, words).collect() == []
