"""A slice replayed piece by piece gives what it gives as a whole, and no more than a few rows are held."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from bookline.operators import replay as R


def _slices():
    """Rows of two made-up slices, sorted as Spark hands them over."""
    rng = np.random.default_rng(3)
    rows = []
    for chunk in (0, 1):
        rows.append((chunk, -1, R.START, None, -1, None, None))
        rows += [(chunk, -1, R.START, None, side, 100.0 + side, 1.0 + chunk) for side in (R.BID, R.ASK)]
        for msg in range(50):
            kind = R.SNAPSHOT if msg % 20 == 10 else R.DELTA
            rows.append((chunk, msg, kind, None, None, None, None))
            rows += [(chunk, msg, kind + 2, seq, side, 99.0 + 3 * side + int(rng.integers(-2, 2)), float(rng.integers(1, 9)))
                     for seq in range(3) for side in (R.BID, R.ASK)]
    df = pd.DataFrame(rows, columns=["chunk", "msg_id", "kind", "seq", "side", "price", "amount"])
    return df.assign(exchange="okx", symbol=None)


@pytest.mark.parametrize("size", [1, 5, 64, 10_000])
def test_pieces_give_what_the_whole_slice_gives(size):
    rows = _slices()
    expected = [R.top_levels_after_messages(part.reset_index(drop=True), R.Book(), 5).assign(chunk=chunk)
                for chunk, part in rows.groupby("chunk")]
    longest = 0

    def top(piece, book):
        nonlocal longest
        longest = max(longest, len(piece))
        return R.top_levels_after_messages(piece, book, 5)

    found = pd.concat(R.replay_slices((rows[i:i + size] for i in range(0, len(rows), size)), top))
    expected = pd.concat(expected)[found.columns]
    assert len(found) > 200 and longest <= size + 7
    pd.testing.assert_frame_equal(found.reset_index(drop=True), expected.reset_index(drop=True), check_dtype=False)


@pytest.mark.parametrize("size", [5, 64, 10_000])
def test_levels_and_quotes_together_are_those_found_apart(size):
    rows = _slices().assign(checksum=None, seq_id=7, event_us=1, receipt_us=2, book_event_us=3)

    def found(fn):
        return pd.concat(R.replay_slices((rows[i:i + size] for i in range(0, len(rows), size)), fn), ignore_index=True)

    both = found(R.filtered_levels_and_quotes)
    assert both["checksum"].map(lambda v: v is None).all()
    for tag, fn in (("level", R.depth_filtered_levels), ("quote", R.quotes_after_messages)):
        part = found(fn)
        assert len(part) > 50
        pd.testing.assert_frame_equal(both[both["tag"] == tag][part.columns].reset_index(drop=True), part, check_dtype=False)
