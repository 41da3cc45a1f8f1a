import hashlib

import corpus_pipeline
from prodrome.sources.scratch import materialize_as_parquet
from tests.llm.corpus import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    collect_retained_rows,
    replace_words,
)

BENCHMARK_ITEM = generate_text("benchmark item", 20)


def generate_spam(seed):
    """Generate deliberately corrupted, low-quality text."""
    return generate_text(seed, 80).upper().replace(" ", "!! ")


def write_tables(spark, data_dir, rows, labels, items):
    make_corpus_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_corpus_df(spark, items, "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rows = [
        *((i, generate_text(i, 80)) for i in range(40)),
        *((i, generate_spam(i)) for i in range(40, 60)),
        (100, generate_text(0, 80).replace("a", "A", 1)),
        (101, replace_words(generate_text(1, 80), {40})),
        (102, f"{generate_text(102, 40)} {BENCHMARK_ITEM} {generate_text(103, 40)}"),
        *(row for row in make_edge_case_rows() if row[0] != 9007),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        rows,
        [(i, int(i < 40)) for i in range(60)],
        [(1, BENCHMARK_ITEM), (2, None)],
    )
    docs = original = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, docs = collect_retained_rows(
            docs, original
        ), materialize_as_parquet(stage(spark, docs, data_dir), name)
        removed_ids.append(
            sorted(
                doc_id
                for doc_id, _ in (
                    input_rows - collect_retained_rows(docs, original)
                ).elements()
            )
        )
    assert removed_ids == [[*range(40, 60), 9001, 9002, 9003], [0, 9004], [101], [102]]

    tokenized_rows = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for _, text in collect_retained_rows(docs, original)
    ]
    assert sorted(row.decoded_sha256 for row in tokenized_rows) == sorted(digests)
    assert all(row.n_tokens == len(row.ids) > 0 for row in tokenized_rows)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert (
        result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        and result.count() == 0
    )
