import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from hoopledger.llm import decontamination, queries
from hoopledger.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contaminated,
)
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    documents,
    create_indexed_documents,
    generate_random_text,
    with_conflicting_columns,
)


def create_benchmark_df(spark, texts):
    return documents(spark, enumerate(texts), "item_id long, text string")


def brute_force_contaminated_positions(texts, items):
    """Yield each text's contaminated word positions by checking every window of every alignment with every item."""
    inverted_index = defaultdict(list)
    item_lengths = []
    for item_id, item in enumerate(items):
        words = re.findall(r"[^\W_]+", item.lower())
        item_lengths.append(len(words))
        for pos, word in enumerate(words):
            inverted_index[word].append((item_id, pos))
    for text in texts:
        alignments = defaultdict(list)
        for pos, word in enumerate(re.findall(r"[^\W_]+", text.lower())):
            for item_id, item_pos in inverted_index[word]:
                alignments[item_id, pos - item_pos].append(pos)
        yield {
            pos
            for (item_id, _), matches in alignments.items()
            if len(matches) >= (min_matches := min(11, item_lengths[item_id]))
            for start in range(len(matches) - min_matches + 1)
            if matches[start + min_matches - 1] - matches[start] < 13
            for pos in range(matches[start], matches[start + min_matches - 1] + 1)
        }


def collect_contaminated_positions(flagged):
    rows = sorted(flagged.collect(), key=lambda row: row.doc_id)
    positions_per_doc = [
        {pos for span in row.spans for pos in range(span.start, span.end)}
        for row in rows
    ]
    assert [(row.contaminated, row.leaked_words) for row in rows] == [
        (bool(positions), len(positions)) for positions in positions_per_doc
    ]
    return positions_per_doc


def test_matching_tolerates_any_two_substitutions_but_not_three(spark):
    item = [f"word{n}" for n in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        "before "
        + " ".join("x" if pos in positions else word for pos, word in enumerate(item))
        for positions in substitutions
    ]
    flagged = flag_contaminated(
        create_indexed_documents(spark, texts),
        create_benchmark_df(spark, [" ".join(item)]),
    )
    assert [
        flag for _, flag in collect_sorted_rows(flagged, "doc_id", "contaminated")
    ] == [len(positions) == 2 for positions in substitutions]


def test_spans_match_brute_force_with_saturated_filter(
    spark, large_scale_plans, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    rng = random.Random(1)
    items = [
        generate_random_text(rng, rng.randint(7, 40), vocabulary=12) for _ in range(20)
    ]

    def generate_noisy_excerpt():
        words = rng.choice(items).split()[rng.choice([0, 0, 3]) :]
        return " ".join("swapped" if rng.random() < 0.12 else word for word in words)

    texts = [
        " ".join(
            rng.choice(
                [generate_noisy_excerpt(), generate_random_text(rng, 15, vocabulary=12)]
            )
            for _ in range(3)
        )
        for _ in range(150)
    ]
    expected = list(brute_force_contaminated_positions(texts, items))
    assert 30 < sum(map(bool, expected)) < 140
    assert (
        collect_contaminated_positions(
            flag_contaminated(
                create_indexed_documents(spark, texts),
                create_benchmark_df(spark, items),
            )
        )
        == expected
    )


def test_edge_case_rows_are_flagged_by_text_regardless_of_id(spark):
    question = "Which café in Zürich serves the finest rösti"
    reformatted = "WHICH CAFÉ, in “ZÜRICH” serves\nthe ﬁnest Rösti?"
    contaminated = [
        (1, reformatted),
        (None, question),
        (2, question),
        (2, question),
        (3, "la " * 500_000 + question),
    ]
    clean = [
        (1, "too short"),
        (4, None),
        (5, ""),
        (6, question.rpartition(" ")[0]),
        (None, "?!"),
    ]
    docs = with_conflicting_columns(
        documents(spark, contaminated + clean), "spans", "identity", "seed", "owner"
    )
    benchmark = create_benchmark_df(spark, [None, "", "too short", question, question])

    flagged = flag_contaminated(docs, benchmark).filter("contaminated")
    assert collect_sorted_rows(flagged, "item_ids", "leaked_words", "seed") == [
        ([3], 8, "mine")
    ] * len(contaminated)
    decontaminated = drop_contaminated(docs, benchmark)
    assert (
        decontaminated.columns == docs.columns
        and collect_sorted_rows(decontaminated, "doc_id", "text") == clean
    )


def test_empty_inputs_have_no_contamination(spark):
    assert collect_contaminated_positions(
        flag_contaminated(
            create_indexed_documents(spark, ["some text"]),
            create_benchmark_df(spark, []),
        )
    ) == [set()]
    assert (
        drop_contaminated(
            create_indexed_documents(spark, []),
            create_benchmark_df(spark, ["a b c d e f g h"]),
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("######",))


def test_sample_corpus_matches_brute_force(spark, tiny_dir):
    texts, items = (
        [row[1] for row in collect_sorted_rows(queries.read(spark, tiny_dir, t))]
        for t in ("documents", "benchmark")
    )
    expected = list(brute_force_contaminated_positions(texts, items))
    assert (
        any(expected)
        and collect_contaminated_positions(queries.benchmark_leaks(spark, tiny_dir))
        == expected
    )
