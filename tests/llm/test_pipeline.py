"""All stages of the corpus pipeline over the small tables."""

from pathlib import Path

from corpus_pipeline import STAGES, run
from tests.conftest import data_dir


def test_rows_that_repeat_ids_or_lack_labels(spark):
    """Repeated rows leave one, different texts with one id stay apart, and no labels are needed."""
    words = [f"{a}{b}" for a in "klmnprst" for b in ("ara", "ono", "eti", "ulu", "isa")]
    texts = [" ".join(words[i::3] * 3) for i in range(3)]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (5, "..."), (6, None)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, id int, key int"
    docs = spark.createDataFrame([(i, t, None, "s", 1, 7, 8) for i, t in rows], schema)
    kept = docs
    for _, stage in STAGES[:3]:
        kept = stage(spark, kept, data_dir("sf0.001"))
    assert sorted(r.text for r in kept.collect()) == sorted(texts) and kept.columns == docs.columns


def test_the_pipeline_keeps_clean_documents(spark):
    root = data_dir("sf0.001")
    documents = spark.read.parquet(str(Path(root) / "documents.parquet"))
    kept, columns = documents, documents.columns
    for _, stage in STAGES[:3]:
        before, kept = kept.count(), stage(spark, kept, root)
        assert kept.columns == columns
        assert 0.8 * before <= kept.count() <= before
    found = run(spark, root)
    assert {r.doc_id for r in found.select("doc_id").collect()} == {r.doc_id for r in kept.select("doc_id").collect()}
    assert {r.shard for r in found.select("shard").collect()} == set(range(8))
