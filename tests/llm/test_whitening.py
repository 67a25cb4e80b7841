import numpy as np
import pytest

from echosift.llm import row_blocks
from echosift.llm.row_blocks import RowBlocks
from echosift.llm.whitening import Whitening, identity_error
from tests.llm.corpus import frame, with_clashing_columns

RNG = np.random.default_rng(0)
VECTORS = RNG.normal(size=(300, 6)) @ RNG.normal(size=(6, 6)) + 1e7
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 5,
    *([1.0] * 5 + [value] for value in (None, np.nan, np.inf, -np.inf)),
]


def embeddings(spark, vectors: list):
    return frame(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )


@pytest.fixture(scope="module")
def whitening(spark):
    return Whitening.fit(
        embeddings(spark, VECTORS.tolist() + INVALID_VECTORS).repartition(5),
        components=4,
    )


def test_fit_matches_svd_despite_large_offset(whitening):
    _, singular_values, axes = np.linalg.svd(
        VECTORS - VECTORS.mean(axis=0), full_matrices=False
    )

    assert whitening.count == 300
    assert whitening.variances == pytest.approx(
        singular_values[:4] ** 2 / 300, rel=1e-9
    )
    assert whitening.explained == pytest.approx(
        singular_values[:4] ** 2 / (singular_values**2).sum(), rel=1e-9
    )
    assert np.abs(axes[:4] @ whitening.axes) == pytest.approx(np.eye(4), abs=1e-9)


def test_loaded_model_transforms_all_rows_and_preserves_other_columns(
    spark, whitening, tmp_path
):
    input_rows = [
        *enumerate(VECTORS.tolist() + INVALID_VECTORS),
        (0, VECTORS[0].tolist()),
        (None, VECTORS[0].tolist()),
    ]
    df = with_clashing_columns(
        frame(spark, input_rows, "vec_id long, embedding array<double>")
    )
    df = df.selectExpr(
        "*", "vec_id AS tag", "array(vec_id) AS vector", "1 AS `odd.name`"
    ).repartition(7)
    whitening.save(spark, str(tmp_path / "whitening"))

    result = Whitening.load(spark, str(tmp_path / "whitening")).transform(df)

    expected = (
        (VECTORS - VECTORS.mean(axis=0)) @ whitening.axes / np.sqrt(whitening.variances)
    )
    output_rows = result.collect()
    assert result.dtypes == df.dtypes and len(output_rows) == len(input_rows)
    for row in output_rows:
        index = row.vec_id or 0
        assert row.embedding == (
            pytest.approx(expected[index], abs=1e-6) if index < 300 else None
        )
        assert [row.tag] == row.vector == [row.vec_id] and row.block == "own block"


def test_covariance_is_identity_only_after_whitening(spark, whitening):
    df = embeddings(spark, VECTORS.tolist())

    assert identity_error(whitening.transform(df)) < 1e-9 and identity_error(df) > 1


def test_splits_large_partition_into_bounded_blocks(spark):
    dimensions = 64
    n_rows = 3 * row_blocks.VALUES_PER_BLOCK // 64 + 5
    vector_expr = (
        f"transform(sequence(1, {dimensions}), place -> double(id % place)) AS vector"
    )

    blocks = RowBlocks.of(
        spark.range(n_rows, numPartitions=1).selectExpr("id AS tag", vector_expr),
        dimensions,
    )

    matrix = np.arange(n_rows)[:, None] % np.arange(1, dimensions + 1)
    assert len(blocks.keys) == 4 and np.array_equal(blocks.sums, matrix.sum(axis=0))
    assert np.array_equal(
        blocks.scatter(np.ones(dimensions)), (matrix - 1).T @ (matrix - 1)
    )
    projected = blocks.project(np.zeros(dimensions), np.ones((dimensions, 1))).collect()
    assert sorted(projected) == [
        (i, [total]) for i, total in enumerate(matrix.sum(axis=1))
    ]


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        ([None, [np.nan]], [None, None]),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        (
            [[0.0, 0.0, 5.0], [3.0, 4.0, 5.0]],
            [pytest.approx([-1.0]), pytest.approx([1.0])],
        ),
    ],
    ids=["none", "unusable", "equal", "on a line"],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    df = embeddings(spark, vectors)

    assert [
        row.embedding for row in sorted(Whitening.fit(df).transform(df).collect())
    ] == expected


def test_invalid_vectors_become_null_without_dropping_rows(spark, whitening):
    assert [
        row.embedding
        for row in whitening.transform(embeddings(spark, INVALID_VECTORS)).collect()
    ] == [None] * 7
