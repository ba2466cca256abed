"""Replay of one bounded slice of an instrument's L2 messages on a live order book.

This is the per-slice helper behind the per-message book queries and the live stream state. Spark
decides the slices, computes the book each slice starts from, and shuffles and sorts the rows; this
module only applies the slice's messages in msg_id order and reports what each query needs after every
message. A slice is bounded by the chunk size, never by the instrument's volume, and passes through in
pieces, so memory holds a piece and a book.

Book rules: a snapshot replaces the whole book; a delta sets a level's absolute amount and an
amount at or below 0 removes it; within one message a later entry for the same price wins. The book
is never truncated, because deep levels rise when better ones are removed.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd

# Row kinds of a replay slice, in the order they sort within one msg_id.
START = 0        # book the slice starts from: one row per live level, plus one marker row
SNAPSHOT = 1     # first row of a snapshot message (carries the message's fields)
DELTA = 2        # first row of a delta message (carries the message's fields)
SNAP_LEVEL = 3   # a level of a snapshot's clean book
DELTA_LEVEL = 4  # a level listed in a delta, in map order then list order
PROBE = 5        # a trade: report the book as it stands when the trade arrives

BID, ASK = 0, 1


class SideBook:
    """One side of a book: price -> amount, plus the prices kept sorted best first."""

    __slots__ = ("sign", "amount", "keys")

    def __init__(self, sign: float):
        self.sign = sign          # -1.0 for bids so that ascending keys are best first
        self.amount: dict[float, float] = {}
        self.keys: list[float] = []

    def clear(self) -> None:
        self.amount = {}
        self.keys = []

    def load(self, prices: list[float], amounts: list[float]) -> None:
        """Install a clean side (one entry per price, amounts above 0)."""
        self.amount = dict(zip(prices, amounts))
        s = self.sign
        self.keys = sorted(s * p for p in self.amount)

    def set(self, price: float, amount: float) -> None:
        book = self.amount
        if amount > 0:
            if price not in book:
                insort(self.keys, self.sign * price)
            book[price] = amount
        elif price in book:
            del book[price]
            keys = self.keys
            del keys[bisect_left(keys, self.sign * price)]

    def __len__(self) -> int:
        return len(self.keys)

    def best(self) -> float | None:
        return self.sign * self.keys[0] if self.keys else None

    def top(self, n: int) -> list[float]:
        s = self.sign
        return [s * k for k in self.keys[:n]]

    def volume(self, n: int) -> float:
        book, s = self.amount, self.sign
        return float(sum(book[s * k] for k in self.keys[:n]))

    def volumes(self, depths: tuple[int, ...]) -> list[float]:
        """Volume of the n best levels for each n of ``depths``, which ascend."""
        book, s, out, total, i = self.amount, self.sign, [], 0.0, 0
        for n in depths:
            for k in self.keys[i:n]:
                total += book[s * k]
            i = n
            out.append(total)
        return out

    def within(self, price: float, n: int) -> bool:
        """True if ``price`` is a level of this side and among its ``n`` best."""
        if price not in self.amount:
            return False
        return bisect_left(self.keys, self.sign * price) < n


class Book:
    """A two-sided book with the msg_id of the last message applied."""

    __slots__ = ("bids", "asks", "last_msg_id")

    def __init__(self):
        self.bids = SideBook(-1.0)
        self.asks = SideBook(1.0)
        self.last_msg_id: int | None = None

    def side(self, side: int) -> SideBook:
        return self.bids if side == BID else self.asks

    def levels(self) -> tuple[list, list, list]:
        """Every live level as parallel lists (side, price, amount), best first per side."""
        sides, prices, amounts = [], [], []
        for code, book in ((BID, self.bids), (ASK, self.asks)):
            for p in book.top(len(book)):
                sides.append(code)
                prices.append(p)
                amounts.append(book.amount[p])
        return sides, prices, amounts


def replay(pdf: pd.DataFrame, book: Book | None = None, emit=None) -> Book:
    """Apply the rows of one slice to ``book`` and call ``emit(book, msg_start, msg_end)``.

    ``pdf`` must be sorted by msg_id, kind and seq. ``msg_start``/``msg_end`` delimit each message's
    rows; probes are reported as messages of their own. START rows seed the book. Returns the book
    after the slice.
    """
    book = Book() if book is None else book
    kind = pdf["kind"].to_numpy()
    msg = pdf["msg_id"].to_numpy()
    side = pdf["side"].to_numpy()
    price = pdf["price"].to_numpy()
    amount = pdf["amount"].to_numpy()
    n = len(pdf)

    i = 0
    if n and kind[0] == START:
        j = int(np.searchsorted(kind != START, True)) if (kind != START).any() else n
        start = pdf.iloc[:j]
        levels = start[start["side"] >= 0]
        for code in (BID, ASK):
            lv = levels[levels["side"] == code]
            book.side(code).load(lv["price"].tolist(), lv["amount"].tolist())
        marker = start[start["side"] < 0]
        if len(marker) and not pd.isna(marker["seq"].iloc[0]):
            book.last_msg_id = int(marker["seq"].iloc[0])
        i = j

    # Message boundaries: each SNAPSHOT, DELTA or PROBE row opens a message.
    opens = np.flatnonzero((kind == SNAPSHOT) | (kind == DELTA) | (kind == PROBE))
    opens = opens[opens >= i]
    ends = np.append(opens[1:], n)
    side_l, price_l, amount_l = side.tolist(), price.tolist(), amount.tolist()
    for a, b in zip(opens.tolist(), ends.tolist()):
        k = kind[a]
        if k == PROBE:
            if emit is not None:
                emit(book, a, b)
            continue
        if k == SNAPSHOT:
            bp, ba, ap, aa = [], [], [], []
            for r in range(a + 1, b):
                if side_l[r] == BID:
                    bp.append(price_l[r])
                    ba.append(amount_l[r])
                else:
                    ap.append(price_l[r])
                    aa.append(amount_l[r])
            book.bids.load(bp, ba)
            book.asks.load(ap, aa)
        else:
            bids, asks = book.bids, book.asks
            for r in range(a + 1, b):
                (bids if side_l[r] == BID else asks).set(price_l[r], amount_l[r])
        book.last_msg_id = int(msg[a])
        if emit is not None:
            emit(book, a, b)
    return book


def replay_slices(batches: Iterable[pd.DataFrame], fn: Callable[[pd.DataFrame, Book], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What ``fn`` makes of each piece of every slice, given the piece and the book that the slice's earlier ones left.

    The rows come sorted by slice, msg_id, kind and seq. Each slice begins with START rows, and a piece has whole
    messages only.
    """
    book = Book()

    def pieces(parts: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nonlocal book
        # Joined column by column, as pandas would look through every text for missing ones.
        rows = pd.DataFrame({c: np.concatenate([p[c].to_numpy() for p in parts]) for c in parts[0]})
        start = rows["kind"].to_numpy() == START
        begins = np.flatnonzero(start & np.append(True, ~start[:-1])).tolist()
        for a, b in zip([0, *begins], [*begins, len(rows)]):
            if a == b:
                continue
            if start[a]:
                book = Book()
            piece = rows.iloc[a:b].reset_index(drop=True)
            res = fn(piece, book)
            res.insert(2, "chunk", piece["chunk"].iloc[0])
            yield res

    held: list[pd.DataFrame] = []  # rows of the last message, which may go on in the next batch
    for batch in batches:
        if batch.empty:
            continue
        msg = batch["msg_id"].to_numpy()
        if held and held[-1]["msg_id"].iloc[-1] != msg[0]:
            yield from pieces(held)
            held = []
        others = np.flatnonzero(msg != msg[-1])
        last = int(others[-1]) + 1 if len(others) else 0
        if last:
            yield from pieces([*held, batch.iloc[:last]])
            held = []
        held.append(batch.iloc[last:])
    if held:
        yield from pieces(held)


def _quotes(pdf: pd.DataFrame, levels: int, one_sided: bool = False):
    """What to call after every message of a sorted slice, and what then gives the quotes it noted."""
    out: dict[str, list] = {c: [] for c in ("msg_id", "receipt_us", "book_event_us", "checksum",
                                            "best_bid", "best_ask", "bid_volume", "ask_volume")}
    msg = pdf["msg_id"].tolist()
    receipt = pdf["receipt_us"].tolist()
    book_event = pdf["book_event_us"].tolist()
    checksum = pdf["checksum"].tolist()

    def emit(book: Book, a: int, b: int) -> None:
        if not one_sided and (not book.bids or not book.asks):
            return
        out["msg_id"].append(msg[a])
        out["receipt_us"].append(receipt[a])
        out["book_event_us"].append(book_event[a])
        out["checksum"].append(checksum[a])
        out["best_bid"].append(book.bids.best())
        out["best_ask"].append(book.asks.best())
        out["bid_volume"].append(book.bids.volume(levels))
        out["ask_volume"].append(book.asks.volume(levels))

    def result() -> pd.DataFrame:
        return _with_keys(pdf, _typed(pd.DataFrame(out), ints=("msg_id", "receipt_us", "book_event_us"),
                                      strings=("checksum",),
                                      floats=("best_bid", "best_ask", "bid_volume", "ask_volume")))

    return emit, result


def quotes_after_messages(pdf: pd.DataFrame, book: Book, levels: int = 5, one_sided: bool = False) -> pd.DataFrame:
    """Best bid and ask and top-``levels`` volumes after every message with a two-sided book; with
    ``one_sided`` after all messages, an empty side having no best price."""
    emit, result = _quotes(pdf, levels, one_sided)
    replay(pdf, book, emit)
    return result()


def depth_volumes(pdf: pd.DataFrame, book: Book, depths: tuple[int, ...], interval_us: int) -> pd.DataFrame:
    """Per interval of receipt time and depth: the volumes within the ``depth`` best levels of either side, summed
    over the messages of the slice, and their number.

    A side is added up only after messages that change it.
    """
    receipt, kind, side = pdf["receipt_us"].tolist(), pdf["kind"].tolist(), pdf["side"].tolist()
    now = {BID: np.zeros(len(depths)), ASK: np.zeros(len(depths))}
    sums: dict[int, np.ndarray] = {}
    fresh = True

    def emit(book: Book, a: int, b: int) -> None:
        nonlocal fresh
        changed = (BID, ASK) if fresh or kind[a] == SNAPSHOT else {*side[a + 1:b]}
        fresh = False
        for code in changed:
            now[int(code)] = np.array(book.side(code).volumes(depths))
        start = int(receipt[a] // interval_us) * interval_us
        if start not in sums:
            sums[start] = np.zeros((3, len(depths)))
        sums[start] += (now[BID], now[ASK], np.ones(len(depths)))

    replay(pdf, book, emit)
    rows = [(start, n, *total[:, i]) for start, total in sums.items() for i, n in enumerate(depths)]
    res = pd.DataFrame(rows, columns=["interval_us", "levels", "bid_volume", "ask_volume", "messages"])
    return _with_keys(pdf, _typed(res, ints=("interval_us", "levels", "messages"), floats=("bid_volume", "ask_volume")))


def top_levels_after_messages(pdf: pd.DataFrame, book: Book, n: int = 5) -> pd.DataFrame:
    """The ``n`` best levels of each side after every message, ranked from 1."""
    out: dict[str, list] = {c: [] for c in ("msg_id", "side", "level", "price", "amount")}
    msg = pdf["msg_id"].tolist()

    def emit(book: Book, a: int, b: int) -> None:
        for name, sb in (("bid", book.bids), ("ask", book.asks)):
            for lvl, p in enumerate(sb.top(n), start=1):
                out["msg_id"].append(msg[a])
                out["side"].append(name)
                out["level"].append(lvl)
                out["price"].append(p)
                out["amount"].append(sb.amount[p])

    replay(pdf, book, emit)
    return _with_keys(pdf, _typed(pd.DataFrame(out), ints=("msg_id", "level"), strings=("side",),
                                  floats=("price", "amount")))


def _kept_levels(pdf: pd.DataFrame, depth: int):
    """What to call after every message of a sorted slice, and what then gives the levels it kept."""
    kind = pdf["kind"].to_numpy()
    keep = np.zeros(len(pdf), dtype=bool)
    side_l = pdf["side"].tolist()
    price_l = pdf["price"].tolist()
    amount_l = pdf["amount"].tolist()

    def emit(book: Book, a: int, b: int) -> None:
        if kind[a] != DELTA:
            return
        for r in range(a + 1, b):
            amt = amount_l[r]
            keep[r] = not (amt > 0) or book.side(side_l[r]).within(price_l[r], depth)

    def result() -> pd.DataFrame:
        # Message fields travel on the message's first row; carry them to its levels.
        fields = ["checksum", "seq_id", "event_us", "receipt_us"]
        opener = np.where((kind == SNAPSHOT) | (kind == DELTA) | (kind == PROBE), np.arange(len(pdf)), -1)
        opener = np.maximum.accumulate(opener) if len(opener) else opener
        rows = np.flatnonzero(keep & (kind == DELTA_LEVEL))
        src = opener[rows]
        kept = pd.DataFrame({
            "msg_id": pdf["msg_id"].to_numpy()[rows],
            "side": np.where(pdf["side"].to_numpy()[rows] == BID, "bid", "ask"),
            "price": pdf["price"].to_numpy()[rows],
            "amount": pdf["amount"].to_numpy()[rows],
        })
        for f in fields:
            kept[f] = pdf[f].to_numpy()[src] if len(src) else pdf[f].iloc[:0].to_numpy()
        return _with_keys(pdf, _typed(kept, ints=("msg_id", "seq_id", "event_us", "receipt_us"),
                                      strings=("side", "checksum"), floats=("price", "amount")))

    return emit, result


def depth_filtered_levels(pdf: pd.DataFrame, book: Book, depth: int = 30) -> pd.DataFrame:
    """Delta levels that survive the depth filter, with their message's fields.

    A level with amount at or below 0 always passes; any other passes only if its price is among
    the ``depth`` best of its side once the whole message is applied.
    """
    emit, result = _kept_levels(pdf, depth)
    replay(pdf, book, emit)
    return result()


def filtered_levels_and_quotes(pdf: pd.DataFrame, book: Book, depth: int = 30, levels: int = 5) -> pd.DataFrame:
    """Kept delta levels (tag 'level') and two-sided quotes (tag 'quote') from one replay."""
    note_levels, kept_levels = _kept_levels(pdf, depth)
    note_quotes, noted_quotes = _quotes(pdf, levels)

    def emit(book: Book, a: int, b: int) -> None:
        note_levels(book, a, b)
        note_quotes(book, a, b)

    replay(pdf, book, emit)
    parts = [kept_levels().assign(tag="level"), noted_quotes().assign(tag="quote")]

    def stacked(column: str, kind: str, empty) -> np.ndarray | pd.Series:
        found = [p[column] if column in p else pd.Series([empty], dtype=kind).repeat(len(p)) for p in parts]
        return np.concatenate([s.to_numpy() for s in found]) if kind == "object" else pd.concat(found, ignore_index=True)

    text, ints = ("exchange", "symbol", "tag", "side", "checksum"), ("msg_id", "seq_id", "event_us", "receipt_us", "book_event_us")
    cols = ["exchange", "symbol", "tag", "msg_id", "side", "price", "amount", "checksum", "seq_id",
            "event_us", "receipt_us", "book_event_us", "best_bid", "best_ask", "bid_volume",
            "ask_volume"]
    return pd.DataFrame({c: stacked(c, "object", None) if c in text else stacked(c, "Int64", pd.NA) if c in ints
                         else stacked(c, "float64", np.nan) for c in cols})


def book_at_probes(pdf: pd.DataFrame, book: Book) -> pd.DataFrame:
    """For every probe row: the last L2 message applied before it and the best quotes then."""
    out: dict[str, list] = {c: [] for c in ("msg_id", "book_msg_id", "best_bid", "best_ask")}
    msg = pdf["msg_id"].tolist()
    kind = pdf["kind"].to_numpy()

    def emit(book: Book, a: int, b: int) -> None:
        if kind[a] != PROBE:
            return
        out["msg_id"].append(msg[a])
        out["book_msg_id"].append(book.last_msg_id)
        has_book = book.last_msg_id is not None
        out["best_bid"].append(book.bids.best() if has_book else None)
        out["best_ask"].append(book.asks.best() if has_book else None)

    replay(pdf, book, emit)
    return _with_keys(pdf, _typed(pd.DataFrame(out), ints=("msg_id", "book_msg_id"),
                                  floats=("best_bid", "best_ask")))


def top_levels_at_probes(pdf: pd.DataFrame, book: Book, n: int) -> pd.DataFrame:
    """The ``n`` best levels of each side of the book as every probe finds it."""
    rows: list[tuple] = []
    msg, kind = pdf["msg_id"].tolist(), pdf["kind"].tolist()

    def emit(book: Book, a: int, b: int) -> None:
        if kind[a] == PROBE:
            rows.extend((msg[a], name, p, side.amount[p]) for name, side in (("bid", book.bids), ("ask", book.asks)) for p in side.top(n))

    replay(pdf, book, emit)
    res = pd.DataFrame(rows, columns=["msg_id", "side", "price", "amount"])
    return _with_keys(pdf, _typed(res, ints=("msg_id",), strings=("side",), floats=("price", "amount")))


def fill_amounts(levels: list[tuple[float, float]], values: tuple[int, ...]) -> list[float | None]:
    """The amount that an order of each value takes from ``levels`` (price and amount, best first), or None if they are
    worth less. ``values`` ascend."""
    out, taken, worth, i = [], 0.0, 0.0, 0
    for value in values:
        while i < len(levels) and worth + levels[i][0] * levels[i][1] < value:
            taken += levels[i][1]
            worth += levels[i][0] * levels[i][1]
            i += 1
        out.append(taken + (value - worth) / levels[i][0] if i < len(levels) else None)
    return out


def order_costs_at_probes(pdf: pd.DataFrame, book: Book, values: tuple[int, ...], interval_us: int) -> pd.DataFrame:
    """Per interval of receipt time, side and order value: the number of probes, how many books could fill the order,
    and the sum of its costs against the mid price in basis points.

    A probe follows the message it asks about, which leaves a two-sided book.
    """
    receipt, kind = pdf["receipt_us"].tolist(), pdf["kind"].tolist()
    sums: dict[tuple, list] = {}
    now = 0

    def emit(book: Book, a: int, b: int) -> None:
        nonlocal now
        if kind[a] != PROBE:
            now = int(receipt[a] // interval_us) * interval_us
            return
        mid = (book.bids.best() + book.asks.best()) / 2
        for name, side, sign in (("buy", book.asks, 1), ("sell", book.bids, -1)):
            levels = [(p, side.amount[p]) for p in side.top(len(side))]
            for value, amount in zip(values, fill_amounts(levels, values)):
                total = sums.setdefault((now, name, value), [0, 0, 0.0])
                total[0] += 1
                if amount is not None:
                    total[1] += 1
                    total[2] += sign * 10_000 * (value / amount - mid) / mid

    replay(pdf, book, emit)
    res = pd.DataFrame([(*key, *total) for key, total in sums.items()],
                       columns=["interval_us", "side", "order_value", "samples", "filled", "cost"])
    return _with_keys(pdf, _typed(res, ints=("interval_us", "order_value", "samples", "filled"), strings=("side",), floats=("cost",)))


def _typed(df: pd.DataFrame, ints=(), strings=(), floats=()) -> pd.DataFrame:
    """Give result columns exact dtypes: nullable 64-bit integers, text, doubles.

    Integer columns of a slice arrive as doubles when they hold NULLs; they convert back exactly
    because epoch microseconds and ids stay far below 2**53.
    """
    for c in ints:
        df[c] = pd.array(df[c], dtype="Int64") if len(df) else pd.array([], dtype="Int64")
    for c in strings:
        df[c] = df[c].astype("object").where(df[c].notna(), None)
    for c in floats:
        df[c] = df[c].astype("float64")
    return df


def _with_keys(src: pd.DataFrame, res: pd.DataFrame) -> pd.DataFrame:
    """Prefix a result with the slice's instrument (constant within a group)."""
    exchange = src["exchange"].iloc[0] if len(src) else None
    symbol = src["symbol"].iloc[0] if len(src) else None
    res.insert(0, "symbol", symbol)
    res.insert(0, "exchange", exchange)
    return res
