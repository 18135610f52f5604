import corpus_pipeline
from tests.llm.rows import documents, save


def test_stages_keep_clean_documents_and_their_columns(spark, scratch_dir):
    long = " ".join(f"word{i}" for i in range(200))
    words = "one two three four five six seven eight nine ten".split()
    texts = [long, long, long + " more", None, *(" ".join(words[i:] + words[:i]) for i in range(10))]
    foreign = {900: "Привет, как твои дела сегодня вечером"}
    table = documents(spark, texts).unionByName(documents(spark, foreign))
    tables_dir = save(table, scratch_dir, "documents")
    docs = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables_dir)
        assert docs.columns == table.columns
    assert {row.doc_id for row in docs.collect()} == {0, *range(3, 14)}
    pieces = corpus_pipeline.run(spark, tables_dir)
    assert {row.doc_id for row in pieces.collect()} == {0, *range(3, 14)}


def test_empty_corpus(spark, scratch_dir):
    tables_dir = save(documents(spark, {}), scratch_dir, "documents")
    assert corpus_pipeline.run(spark, tables_dir).count() == 0
