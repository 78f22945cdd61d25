import math

import numpy as np
import pytest

from tests.llm.corpus import run_sql_on_tables
from tests.support import assert_same, rows
from trustmart.llm.embedding_dedup import (
    CELLS_PER_BUCKET,
    _bucket_cell_masks,
    _assign_cells,
    find_embedding_duplicates,
)
from trustmart.llm.plain_sql import EMBEDDING_DEDUP_SQL
from trustmart.session import create_small_df

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("cell_size, tile_size", [(6, 1000), (400, 60), (2, 25)])
def test_edges_and_components_match_all_pairs_sql(spark, cell_size, tile_size):
    rng = np.random.default_rng(1)
    clusters = [
        rng.normal(np.eye(6)[axis], std, (70, 6))
        for axis, std in enumerate((0.02, 0.1, 0.2))
    ]
    vectors = np.vstack(
        [rng.normal(size=(300, 6)), *clusters, np.tile(clusters[1][:3], (10, 1))]
    )
    records = [
        (vec_id, vector.tolist(), vec_id % 2 if vec_id > 8 else 5)
        for vec_id, vector in enumerate(vectors)
    ]
    df = create_small_df(spark, records, SCHEMA)
    expected = run_sql_on_tables(EMBEDDING_DEDUP_SQL, embeddings=df.toArrow())
    assert_same(
        find_embedding_duplicates(df, cell_size=cell_size, tile_size=tile_size),
        expected,
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]] * 2
    records = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    records += [
        (20, [1, 0], None),
        (21, [1, 0], None),
        (22, [1, 0], 2),
        (23, [1, 0, 0], 1),
        (24, [1] * 20_000, 1),
    ]
    duplicates = [
        (30, [1, 0], 1),
        (31, [3e38, 1e37], 1),
        (31, [3e38, 1e37], 1),
        (None, [1e-40, 0], 1),
    ]
    df = create_small_df(spark, records + duplicates, SCHEMA).selectExpr(
        "*", "1 AS point", "2 AS row", "3 AS n_links"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in records]
    assert rows(find_embedding_duplicates(df)) == [
        *singletons,
        *[(vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in duplicates],
    ]


def test_empty_input_returns_empty_output(spark):
    assert find_embedding_duplicates(create_small_df(spark, [], SCHEMA)).isEmpty()


def test_replicates_boundary_vectors_but_not_core_vectors():
    angles = np.array([0.05, 0.3, 0.7])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    home_cells, is_core, buckets, masks = (
        part.to_pylist() for part in _assign_cells(unit_vectors, np.eye(2), radius=0.25)
    )
    assert (home_cells, is_core) == ([2, 0, 0], [True, False, False])
    assert (buckets, masks) == ([[], [0], [0]], [[], [0b101], [0b011]])


def test_replicates_vector_once_per_probed_bucket():
    probed_cells = np.zeros((3, 2 * CELLS_PER_BUCKET + 1), bool)
    probed_cells[0], probed_cells[1, [CELLS_PER_BUCKET + 1, CELLS_PER_BUCKET + 2]] = (
        True,
        True,
    )
    buckets, masks = (part.to_pylist() for part in _bucket_cell_masks(probed_cells))
    full_mask = 2**CELLS_PER_BUCKET - 1
    assert (buckets, masks) == (
        [[0, 1, 2], [1], []],
        [[full_mask, full_mask, 1], [0b110], []],
    )


def test_chain_forms_one_component_across_blocks_of_large_cell(spark):
    angles = np.random.default_rng(2).uniform(0, 3, 4_000)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).tolist()
    df = create_small_df(
        spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)], SCHEMA
    )
    unit_vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    neighbour_counts = (unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1
    expected = [
        (vec_id, count, 0, vec_id == 0) for vec_id, count in enumerate(neighbour_counts)
    ]
    assert rows(find_embedding_duplicates(df, cell_size=4_000)) == expected
