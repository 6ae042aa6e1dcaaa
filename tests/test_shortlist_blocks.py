"""Tests that cells in a block share candidate items and keep only each query's top k while streaming over them."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.functions.matrices import matrix_to_list_array
from matinee.operators import search
from tests.support import assert_rows

DOT_PRODUCT_TERM = search.ScoreTerm("v", "dot")


@pytest.mark.parametrize("scored_bytes", [1, 1 << 20])
def test_top_k_merges_across_batches_and_breaks_ties_by_lower_id(
    monkeypatch, scored_bytes
):
    monkeypatch.setattr(search, "SCORED_BYTES", scored_bytes)
    queries = pa.table(
        {
            "cells": [1, 2],
            "query_id": [10, 20],
            "v": matrix_to_list_array(np.array([[1.0], [-1.0]])),
        }
    )
    stream = pa.table(
        {
            "queries": [search._serialize_table(queries), *[None] * 6],
            "cells": [None, 3, 3, 1, 3, 3, 2],
            "item_id": [9, 9, 8, 7, 6, 5, 4],
            "v": matrix_to_list_array(
                np.array([[2.0], [2.0], [1.0], [-5.0], [3.0], [2.0], [9.0]])
            ),
        }
    )
    top_k = pa.concat_tables(
        search._top_k_per_cell(
            iter([stream[:1], stream[1:4], stream[4:]]), DOT_PRODUCT_TERM, 2
        )
    )
    assert_rows(
        top_k.select(["query_id", "item_id"]), [(10, 6), (10, 5), (20, 8), (20, 5)]
    )
