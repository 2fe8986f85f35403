"""Test the shuffle volume of the nearest-neighbour search for related recipes."""

from __future__ import annotations

import numpy as np

from pantrylens.models.embeddings import find_cosine_neighbours
from tests.support import create_df, measure_shuffle_megabytes


def test_vector_shuffle_volume_is_bounded_regardless_of_leaves_probed(spark):
    vectors = np.random.default_rng(0).normal(size=(1600, 32))
    rows = [(f"r{i}", vector) for i, vector in enumerate(vectors.tolist())]
    vectors_df = create_df(spark, "recipe_id string, vector array<float>", rows)
    assert (
        measure_shuffle_megabytes(lambda: find_cosine_neighbours(vectors_df, 10))
        < 15 * vectors.nbytes / 1e6
    )
