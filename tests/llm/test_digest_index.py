"""A digest index that is opened again knows all its texts, whatever settings the caller gives."""

from fieldforce.llm.exact_dedup import DigestIndex, exact_duplicates


def test_reopened_index_keeps_its_buckets(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(500)], "doc_id long, text string")
    path = str(tmp_path / "index")
    assert exact_duplicates(docs, DigestIndex.open(spark, path, buckets=16)).where("kept").count() == 500
    again = docs.selectExpr("doc_id + 1000 AS doc_id", "text")
    index = DigestIndex.open(spark.newSession(), path, buckets=8)
    judged = exact_duplicates(again, index)
    assert (judged.count(), judged.where("kept").count()) == (500, 0)
    assert index.entries().count() == 500
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("digest_index_")]
