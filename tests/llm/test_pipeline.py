"""The whole corpus pipeline on documents with planted cases and columns named like its own."""

import random

import corpus_pipeline
from cartonyard.llm.byte_bpe import ByteBpe
from cartonyard.llm.queries import tokenizer_file


def test_stages_remove_what_they_should_and_keep_all_columns(spark, scratch):
    # made-up words; the insults stand for toxic ones
    random_ = random.Random(9)
    words = ["".join(random_.choice("aeiourtns") for _ in range(6)) for _ in range(900)]
    said = lambda n: " ".join(random_.choice(words) for _ in range(n))
    item, passage = said(25), said(60)
    texts = {i: said(80) for i in range(300)}
    texts |= {i: said(10) + " blorgface wumpkin blorghead " + said(10) for i in range(300, 400)}
    texts |= {400: texts[7], 401: texts[7] + " more", 402: said(30) + " " + item, 403: said(50) + passage, 404: passage + said(50),
              405: None, 406: "", 407: "  "}
    rows = [(i, text, len(text or ""), "t", i, None, "r") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long, toxic string, `found` int, row string, repeats string").write.parquet(
        scratch + "/documents.parquet")
    spark.createDataFrame([(i, int(i >= 300)) for i in range(400)], "doc_id long, toxic int").write.parquet(scratch + "/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "text", "n_chars", "toxic", "found", "row", "repeats", "token_ids"]
    kept = {row.doc_id: row for row in found.withColumn("back", ByteBpe(spark, tokenizer_file("byte_bpe_50k.tiktoken")).decode("token_ids")).collect()}
    gone = texts.keys() - kept.keys()
    assert gone & set(range(300)) == set() and {400, 401, 402} <= gone and len(gone & set(range(300, 400))) >= 95
    assert kept.keys() >= {403, 404, 405, 406, 407}
    for i, row in kept.items():
        assert (row.toxic, row.found, row.row, row.repeats) == ("t", i, None, "r") and bytes(row.back) == (row.text or "").encode()
        assert row.text == (texts[i].replace(passage, "") if i in (403, 404) else texts[i])
