import corpus_pipeline
from firmtrace.scratch import materialize
from firmtrace.sources.tables import table_location
from tests.llm.support import documents, prose
from tests.support import make_df, collect_sorted

STORY = prose(1, 200, "abcdef")
QUESTION = prose(2, 15, "abcdef")
ROWS = [
    (1, STORY, "xa", "web"),
    (1, STORY, "xa", "web"),
    (2, None, None, None),
    (3, "", "xa", "web"),
    (4, STORY.replace(" ", "\n"), "xa", "news"),
    (5, f"{STORY} fade", None, "news"),
    (6, f"{prose(3, 80, 'abcdef')} {QUESTION}", "xa", "web"),
    (7, prose(4, 50_000, "abcdef"), None, None),
    (None, prose(5, 30, "abcdef"), "xa", "web"),
]


def write_inputs(spark, data_dir, rows) -> str:
    documents(spark, rows).write.parquet(table_location(data_dir, "documents"))
    make_df(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        table_location(data_dir, "benchmark")
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    data_dir, docs_df = write_inputs(spark, tmp_path, ROWS), documents(spark, ROWS)
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns + ["epoch"] * (name == "mix_sources")
        assert collect_sorted(
            docs_df.select("row", "key", "lot", "repeats").distinct()
        ) == [("mine",) * 4]
        ids_by_stage[name] = [doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")]
    assert ids_by_stage == {
        "language_id": [None, 1, 1, 4, 5, 6, 7],
        "exact_dedup": [None, 1, 5, 6, 7],
        "near_dedup": [None, 1, 6, 7],
        "decontaminate": [None, 1, 7],
        "mix_sources": [None, None, 1, 1, 7],
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).isEmpty()
