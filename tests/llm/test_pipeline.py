"""The whole preparation of a corpus, on small made-up documents."""

import random

import corpus_pipeline


def test_bad_documents_go_and_clean_ones_stay(spark, workdir):
    """The texts, languages and the password are made up for the test."""
    rng = random.Random(7)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(300)] for lang, letters in (("xx", "abcdefgh"), ("yy", "ijklmnop"))}
    odd = lambda: ["".join(rng.choices("qrstuvwxyz0123456789=:", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 12))]
    text = lambda lang, n=80: " ".join([*rng.choices(words[lang], k=n), *odd()])
    rows = [(k, text(lang := "xx" if k % 2 else "yy"), lang, f"s{k % 9}") for k in range(300)]
    leaked = text("xx", 30)
    rows += [(400, rows[1][1], "xx", "s1"), (401, rows[2][1] + " end", "yy", "s2"), (402, f"{text('xx')} {leaked} {text('xx')}", "xx", "s3"),
             (403, f"{text('xx', 38)} password = hunter2345 {text('xx', 38)}", "xx", "s4"), (404, None, "xx", "s5"), (405, "", None, None)]
    docs = [(doc, body, lang, source, len(body or "")) for doc, body, lang, source in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([("b1", leaked)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    found = corpus_pipeline.run(spark, workdir).collect()
    kept = {doc for row in found for doc in row["doc_ids"]}
    assert kept & {402, 403, 404, 405} == {403}
    assert len(kept & {1, 400}) == len(kept & {2, 401}) == 1
    # In so small a corpus, the least typical texts of each length count as another language.
    assert len(kept & set(range(300))) >= 280
    assert not any("hunter2345" in row["text"] for row in found)
