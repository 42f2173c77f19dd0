from collections import Counter

import corpus_pipeline
from hoopledger.llm import queries, sql
from hoopledger.sources.scratch import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import documents, run_sql, with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark, sample_dir, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs[name] = (
                docs.columns,
                [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")],
            )
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    sharded = corpus_pipeline.run(spark, sample_dir).collect()
    columns, (
        all_ids,
        filtered_ids,
        deduplicated_ids,
        decontaminated_ids,
        mixed_ids,
    ) = zip(*stage_inputs.values())
    assert all(names == columns[0] for names in columns)
    assert (
        set(all_ids)
        > set(filtered_ids)
        > set(deduplicated_ids)
        > set(decontaminated_ids)
        > set(mixed_ids)
    )

    labels = collect_sorted_rows(
        queries.read(spark, sample_dir, "labels"), "doc_id", "quality"
    )
    assert sum(
        (doc_id in filtered_ids) != label for doc_id, label in labels
    ) <= 0.01 * len(labels)
    clusters = {
        doc_id: root
        for doc_id, _, root in run_sql(sql.NEAR_DUPLICATE_CLASSES, sample_dir)
    }
    assert Counter(clusters[doc_id] for doc_id in deduplicated_ids) == Counter(
        {clusters[doc_id] for doc_id in filtered_ids}
    )
    items = [
        text
        for (text,) in collect_sorted_rows(
            queries.read(spark, sample_dir, "benchmark"), "text"
        )
    ]
    assert not any(item in row.text for row in sharded for item in items)
    assert sorted(row.doc_id for row in sharded) == mixed_ids and {
        row.shard for row in sharded
    } == set(range(40))


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, tiny_dir):
    rows = [
        (1, None, None, None),
        (2, "", "a", 0),
        (2, "", "a", 0),
        (None, "Some words.", "b", 11),
    ]
    docs = documents(
        spark, rows, "doc_id long, text string, source string, n_chars long"
    )
    docs = with_conflicting_columns(docs, "score", "identity", "rate", "copy", "key")
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, tiny_dir))
        assert result.columns == docs.columns + ["size", "shard", "slot"] * (
            name == "sharding"
        )
        assert set(
            collect_sorted_rows(
                result, "score", "identity", "rate", "copy", "key", "row"
            )
        ) <= {("mine",) * 6}
        assert stage(spark, docs.limit(0), tiny_dir).collect() == []
