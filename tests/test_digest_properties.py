"""Block step functions of the digest packer equal one sequential greedy walk."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from snapline.operators.digest import assign_chunks, compose_steps, step_table


def _greedy(widths, cap):
    state, chunk, out = 0, 0, []
    for w in widths:
        if state + w > cap:
            chunk += 1
            state = 0
        state += w
        out.append(chunk)
    return out


@settings(max_examples=300, deadline=None)
@given(
    widths=st.lists(st.integers(min_value=1, max_value=60), min_size=1, max_size=80),
    cap=st.integers(min_value=5, max_value=100),
    block=st.integers(min_value=1, max_value=20),
)
def test_blocks_compose_to_the_greedy_walk(widths, cap, block):
    blocks = [widths[i:i + block] for i in range(0, len(widths), block)]
    table = []
    for b, part in enumerate(blocks):
        table.extend(step_table(b, np.array(part, dtype=np.int64), cap).to_dict("records"))
    starts, first_empty = compose_steps(table)
    got = []
    for b, part in enumerate(blocks):
        state, chunk = starts[b]
        got.extend(assign_chunks(np.array(part, dtype=np.int64), state, chunk, cap).tolist())
    assert got == _greedy(widths, cap)
    assert first_empty == (widths[0] > cap)
