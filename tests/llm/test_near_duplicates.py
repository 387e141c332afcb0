import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from geoterms.llm import reports
from geoterms.llm.near_duplicates import (
    OddSketcher,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from geoterms.llm.prefix_filter import PrefixFilter
from geoterms.sources.dataset import load
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns, words
from tests.work import measured


def shingles(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def deduplicate_brute_force(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    groups = [{n} for n in range(len(shingle_sets))]
    for a, b in combinations(range(len(shingle_sets)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * (min_size + max_size)
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    return [
        (n, len(shingle_sets[n]), min(groups[n]), n == min(groups[n]))
        for n in range(len(shingle_sets))
    ]


def edited(rng, original, n_edits):
    tokens = list(original)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"x{rng.randrange(10**9)}"
    return tokens


def test_report_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = [
        row.text
        for row in load(spark, sample_dir, "documents").orderBy("doc_id").collect()
    ]
    assert collect_sorted_rows(
        reports.near_duplicates(spark, sample_dir)
    ) == deduplicate_brute_force(texts, 4)


@pytest.mark.parametrize("block_rows", [4, 2048])
def test_clusters_chains_and_near_threshold_pairs_match_brute_force(spark, block_rows):
    rng = Random(1)
    base_tokens, chain_tokens, passage = (
        words(rng, 150),
        words(rng, 150),
        words(rng, 100),
    )
    cluster = [edited(rng, base_tokens, rng.randint(0, 5)) for _ in range(60)]
    chain = [chain_tokens := edited(rng, chain_tokens, 3) for _ in range(30)]
    overlapping = [passage + words(rng, rng.randint(5, 40)) for _ in range(30)]
    texts = [
        " ".join(tokens) for tokens in rng.sample(cluster + chain + overlapping, 120)
    ]
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, texts), block_rows=block_rows)
    ) == deduplicate_brute_force(texts, 5)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_prefix_filter_has_no_false_negatives(percent):
    rng = Random(percent)
    sets = [
        set(rng.sample(range(14), rng.randint(1, 12))) | {100 + n * (n % 3 == 0)}
        for n in range(400)
    ]
    prefix_filter = PrefixFilter(
        [np.array(sorted(elements)) for elements in sets], percent
    )
    indices = np.arange(len(sets))
    is_candidate = np.array(
        [prefix_filter.may_link(index, indices) for index in indices]
    )
    is_similar = np.array(
        [
            [a is not b and 100 * len(a & b) >= percent * len(a | b) for b in sets]
            for a in sets
        ]
    )
    assert (
        is_similar.any()
        and is_candidate[is_similar].all()
        and is_candidate.mean() < 0.5
    )


def test_deduplicates_templated_pages_with_linear_shuffle_volume(spark):
    rng = Random(4)
    template = generate_text(rng, 89, "bb")

    def measure_shuffled_rows(n_pages):
        pages = [
            f"{template} {' '.join(f'{page}-{n}' for n in range(15))}"
            for page in range(n_pages)
        ]
        near_duplicates = [f"{page} more" for page in pages[:20]]
        with measured(spark) as metrics:
            components_df = find_near_duplicate_groups(
                documents(spark, pages + near_duplicates), block_rows=16
            ).select("component_id")
            assert [
                component_id for (component_id,) in collect_sorted_rows(components_df)
            ] == sorted([*range(n_pages), *range(20)])
        return metrics["shuffled"]

    assert measure_shuffled_rows(4_000) < 5 * measure_shuffled_rows(1_000)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text = generate_text(Random(2), 300_000)
    boundary_texts = [
        "a b c d e f g h",
        "a b c d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    texts = [
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "one two three",
        "É",
        "é",
        "a\xa0b",
        *boundary_texts,
    ]
    texts += [long_text, f"{long_text} more", f"{long_text[:500_000]} other"]
    assert collect_sorted_rows(
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, texts)))
    ) == deduplicate_brute_force(texts, 5)


def test_handles_null_and_duplicate_ids(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["same"] * 4 + [None], ids=[None, 2, 2, 5, 6])
    )
    assert collect_sorted_rows(find_near_duplicate_groups(docs_df)) == [
        (None, 1, None, True),
        (2, 1, 2, True),
        (2, 1, 2, True),
        (5, 1, 2, False),
        (6, 0, 6, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted_rows(
        deduplicated_df.select("doc_id")
    ) == [(None,), (2,), (6,)]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    rng, sketcher = Random(3), OddSketcher()
    errors = []
    for _ in range(200):
        original = words(rng, 300)
        pair = [" ".join(original), " ".join(edited(rng, original, rng.randint(1, 6)))]
        sketch_a, sketch_b = sketcher.odd_sketches(
            sketcher.minhashes(sketcher.shingle_sets(pa.array(pair)))
        )
        hamming_distance = int(np.bitwise_count(sketch_a ^ sketch_b).sum())
        estimate = 1 + sketcher.bits / (4 * sketcher.samples) * np.log(
            1 - 2 * hamming_distance / sketcher.bits
        )
        a, b = (shingles(text, 5) for text in pair)
        errors.append(estimate - len(a & b) / len(a | b))
        assert hamming_distance <= sketcher.max_differing_bits
    assert abs(np.mean(errors)) < 0.005 and np.std(errors) < 0.025
