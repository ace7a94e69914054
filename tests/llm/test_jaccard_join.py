"""Test the Jaccard similarity join against brute-force pairwise comparison."""

from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_docs_df,
    lower,
    reference_connected_components,
    with_duplicate_and_null_ids,
    words,
)
from tests.support import assert_rows_equal
from tillhouse.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)


def shingles(text, width=5):
    tokens = words(lower(text))
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def links(shingle_sets, threshold_percent):
    for left_id, right_id in combinations(shingle_sets, 2):
        intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
        union_size = (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - intersection_size
        )
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            yield left_id, right_id, intersection_size, intersection_size / union_size


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator(4)
    original = generator.prose(70)
    footer = generator.prose(50)
    long_text = generator.prose(40_000)
    nine_words = generator.prose(9)
    edit_chain = [generator.prose(60)]
    for _ in range(15):
        edit_chain.append(generator.edited(edit_chain[-1], 1))
    corpus = [
        *edit_chain,
        *[generator.edited(original, generator.randint(0, 3)) for _ in range(70)],
        original.upper(),
    ]
    corpus += [f"{generator.prose(size)} {footer}" for size in range(20)] + [
        long_text,
        generator.edited(long_text, 100),
    ]
    # Add pairs that are exactly at the threshold, just below it, and matching only in the first half.
    corpus += [
        nine_words,
        nine_words.rpartition(" ")[0],
        nine_words.rsplit(" ", 2)[0],
        long_text[: len(long_text) // 2],
        *EDGE_CASE_TEXTS,
    ]
    generator.shuffle(corpus)
    return corpus


def test_groups_match_reference_connected_components(spark, texts):
    shingle_sets = dict(enumerate(map(shingles, texts)))
    roots = reference_connected_components(
        shingle_sets, [edge[:2] for edge in links(shingle_sets, 80)]
    )
    result_df = find_near_duplicate_groups(
        with_duplicate_and_null_ids(create_docs_df(spark, texts))
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, len(shingle_set), roots[doc_id])
            for doc_id, shingle_set in shingle_sets.items()
        ],
    )


@pytest.mark.parametrize(
    ("percent", "width", "fragments"), [(80, 5, 8), (45, 2, 3), (100, 1, 1)]
)
def test_finds_all_similar_pairs_with_exact_overlaps_across_fragments(
    spark, texts, percent, width, fragments
):
    shingle_sets = [shingles(text, width) for text in texts]
    duplicates = {
        doc_id: shingle_sets.index(shingle_set)
        for doc_id, shingle_set in enumerate(shingle_sets)
        if shingle_set and shingle_sets.index(shingle_set) < doc_id
    }
    result = find_similar_pairs(
        create_docs_df(spark, texts), percent / 100, width, fragments=fragments
    )
    assert_rows_equal(result.copies, duplicates.items())
    assert_rows_equal(
        result.links,
        links(
            {
                doc_id: shingle_set
                for doc_id, shingle_set in enumerate(shingle_sets)
                if doc_id not in duplicates
            },
            percent,
        ),
    )


def test_large_near_duplicate_and_boilerplate_clusters_avoid_pair_explosion(spark):
    generator, cluster_size = TextGenerator(5), 40_000

    def make_cluster(first_id, n_unique_words):
        suffix_expr = f"array_join(transform(sequence(1, {n_unique_words}), place -> concat(id, '-', place)), ' ')"
        return spark.range(first_id, first_id + cluster_size).selectExpr(
            "id AS doc_id", f"'{generator.prose(44)} ' || {suffix_expr} AS text"
        )

    group_sizes_df = (
        find_near_duplicate_groups(
            make_cluster(0, 1).union(make_cluster(cluster_size, 6))
        )
        .groupBy("component_id")
        .count()
    )
    assert_rows_equal(
        group_sizes_df.groupBy("count").count(), [(cluster_size, 1), (1, cluster_size)]
    )


def test_drop_near_duplicates_preserves_columns_and_null_or_empty_texts(spark):
    docs = create_docs_df(spark, ["a b", "A  b", None, "", "", "c"])
    assert_rows_equal(drop_near_duplicates(docs), docs.filter("doc_id != 1").collect())


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_docs_df(spark, [])).collect() == []
