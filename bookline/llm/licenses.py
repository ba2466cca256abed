"""Scanning texts for licence wordings with a suffix automaton.

One automaton holds all substrings of all wordings, word by word. A text is streamed through it once, which
gives at each word the longest wording fragment that ends there, whatever its place in whichever wording.
Fragments of a wording that follow each other in text and wording are chained, so a notice with a changed or
missing word is still covered, and the covered share of the wording is its score. Words that tell one licence
from another are never skipped, neither in the text nor in the wording.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bookline.llm.license_texts import PHRASES, TELLING, TEMPLATES
from bookline.llm.tables import map_batches, read_table

# Share of a wording that fragments must cover to give its label.
MIN_COVERED = 0.75
# Fewest words of a fragment, and most words skipped between chained fragments.
MIN_FRAGMENT = 2
MAX_GAP = 8

# In UTF-8, letters and digits of ASCII are words, and so is every byte of any other character.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                  for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.encode().translate(_TO_WORDS).split()


class WordAutomaton:
    """Generalised suffix automaton over the words of several sequences."""

    def __init__(self, sequences: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]  # (sequence, words up to the end) of each occurrence
        for i, sequence in enumerate(sequences):
            state = 0
            for place, word in enumerate(sequence, 1):
                state = self._append(state, word)
                self.ends[state].add((i, place))
        # What ends with a state's words also ends with those of its suffix link.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        self.words = {word for edges in self.next for word in edges}

    def whole_sequences(self, lengths: list[int]) -> list[list[tuple[int, int]]]:
        """For each state, the (sequence, length) of the given sequences with which its longest words end."""
        out: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = [(i, n) for i, n in enumerate(lengths)
                   if (i, n) in self.ends[state] and self.length[self.link[state]] < n <= self.length[state]]
            out[state] = out[self.link[state]] + own
        return out

    def _new(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of ``state``'s longest words followed by ``word``, split off its edge's target if needed."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _append(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def stream(self, words: list[bytes]) -> list[tuple[int, int]]:
        """At each word, the state and length of the longest fragment that ends there."""
        out, state, length = [], 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            out.append((state, length))
        return out


class LicenseScanner:
    def __init__(self, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES):
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        sequences = [words_of(text) for text in [*phrases, *(text for _, text in templates)]]
        self.lengths, self.n_phrases = [len(s) for s in sequences], len(phrases)
        self.automaton = WordAutomaton(sequences)
        # Per wording, the words no text may add, and the places of those no text may lack.
        self._telling = [{w.encode() for key, found in TELLING.items() if key.encode() in s for w in found} for s in sequences]
        self._needed = [[i for i, w in enumerate(s) if w in telling or w.isdigit()]
                        for s, telling in zip(sequences, self._telling, strict=True)]
        self._phrases = self.automaton.whole_sequences(self.lengths[:len(phrases)])
        # Runs of known words shorter than any fragment can't matter.
        self._known = self.automaton.words

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, float]]]:
        """Phrase places (phrase, first word), and covered wordings (wording, first word, end, share)."""
        known = np.fromiter(map(self._known.__contains__, words), bool, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]])))
        places, fragments = [], defaultdict(list)
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - start < MIN_FRAGMENT:
                continue
            run = self.automaton.stream(words[start:end])
            for i, (state, length) in enumerate(run):
                if length < MIN_FRAGMENT:
                    continue
                grows = i + 1 < len(run) and run[i + 1][1] == length + 1
                places += [(p, start + i + 1 - n) for p, n in self._phrases[state] if n <= length]
                for wording, place in self.automaton.ends[state]:
                    if wording >= self.n_phrases and not (
                            grows and (wording, place + 1) in self.automaton.ends[run[i + 1][0]]):
                        fragments[wording].append((start + i + 1 - length, start + i + 1, place - length))
        spans: list[tuple[int, int, int, float]] = []
        covered = [span for wording, found in fragments.items() for span in self._chained(wording, found, words)]
        # Similar wordings compete for the same words; the one covered best gets them.
        for span in sorted(covered, key=lambda s: (-s[3], s[1] - s[2], s)):
            if all(span[2] <= a or span[1] >= b for _, a, b, _ in spans):
                spans.append(span)
        return places, spans

    def _chained(self, wording: int, fragments: list[tuple[int, int, int]],
                 words: list[bytes]) -> list[tuple[int, int, int, float]]:
        """The best chain of fragments around each place where enough of a wording is covered.

        A chain takes fragments in order of text and wording, at most MAX_GAP words apart in the text,
        and skips no word that tells licences apart.
        """
        telling, needed = self._telling[wording], self._needed[wording]

        def lacks(a: int, b: int) -> bool:
            return any(a <= place < b for place in needed)

        chains, out, at = [], [], 0  # (words covered, first word, end in text, end in wording)
        for start, end, place in sorted(fragments):
            while at < len(chains) and start - chains[at][2] > MAX_GAP + self.lengths[wording]:
                at += 1
            # What starts behind a needed word never covers enough, unless it continues a chain.
            best = (-self.lengths[wording] if lacks(0, place) else end - start, start, end, place + end - start)
            for covered, first, text_end, wording_end in chains[at:]:
                begin = max(start, text_end, start + wording_end - place)
                new = end - begin
                if (start - text_end <= MAX_GAP and new > 0 and covered + new > best[0]
                        and not lacks(wording_end, place + begin - start) and telling.isdisjoint(words[text_end:begin])):
                    best = (covered + new, first, end, place + end - start)
            chains.append(best)
        for covered, first, end, wording_end in sorted(chains, reverse=True):
            if covered < MIN_COVERED * self.lengths[wording]:
                break
            if not lacks(wording_end, self.lengths[wording]) and all(end <= a or first >= b for _, a, b, _ in out):
                out.append((wording, first, end, min(1.0, covered / self.lengths[wording])))
        return out


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence wordings in every row; a NULL or empty text has none.

    n_base counts the places of the counted phrases, first_word and last_word are the smallest and largest
    word at which one starts, base_labels and labels list what was found, score is the best covered share
    of any wording, and spans lists label, first word, end word and share of the covered wordings.
    """
    columns = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
               "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
               "spans": pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                            ("share", pa.float64())]))}
    scanners: list[LicenseScanner] = []

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        scanners[:] = scanners or [LicenseScanner()]
        scanner, rows = scanners[0], []
        for text in batch.column("text").fill_null("").to_pylist():
            words = words_of(text)
            places, spans = scanner.scan(words)
            starts, base = [p for _, p in places], {scanner.labels[i] for i, _ in places}
            share = max([1.0 if places else 0.0, *(s for *_, s in spans)])
            rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | {scanner.labels[i] for i, *_ in spans})), share,
                         [{"label": scanner.labels[i], "start": a, "end": b, "share": s} for i, a, b, s in spans]))
        values = zip(*rows, strict=True) if rows else [[] for _ in columns]
        arrays = [pa.array(list(v), kind) for v, kind in zip(values, columns.values(), strict=True)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", *columns])

    return map_batches(docs.select("doc_id", "text"), scan, "doc_id long, n_words long, n_base long, first_word long, "
                       "last_word long, base_labels string, labels string, score double, "
                       "spans array<struct<label: string, start: long, end: long, share: double>>")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence wordings of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
