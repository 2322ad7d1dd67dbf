"""Probability of a word as the sum over all its segmentations into subword pieces.

The pieces are those of an existing tokenizer vocabulary, split into pieces that
start a word and pieces that continue it, plus every single byte, so that each word
has a segmentation.  A word is one starting piece, any continuing pieces and an end.
The forward recursion runs in log space over many words of equal length at once.

The vocabulary file gives the first weights: its scores are merge ranks, which are
read as ``1 / rank``.  :meth:`PieceLattice.expected_uses` then gives, for a set of
words, how often each piece is used over all segmentations, from which better
weights follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import sentencepiece

_BASE = np.uint64(0x9E3779B97F4A7C15)
_CELLS = 1 << 16


def vocabulary_pieces(model_file: str) -> tuple[dict[bytes, float], dict[bytes, float]]:
    """Starting and continuing pieces with their first weights, from a SentencePiece file.

    Pieces that no lower-cased word between white space can hold are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    start, inner = ({bytes([b]): 1 / size for b in range(256)} for _ in range(2))
    for number in range(size):
        if model.is_control(number) or model.is_unknown(number) or model.is_byte(number):
            continue
        piece = model.id_to_piece(number)
        text = piece.removeprefix("▁").encode()
        if text and "▁" not in piece[1:] and text == text.lower():
            (start if piece[0] == "▁" else inner)[text] = 1 / (1 - model.get_score(number))
    return start, inner


def _hashes(pieces: list[bytes]) -> np.ndarray:
    out = np.zeros(len(pieces), np.uint64)
    for n, piece in enumerate(pieces):
        value = 0
        for byte in piece:
            value = (value * int(_BASE) + byte + 1) % (1 << 64)
        out[n] = value
    return out


class PieceLattice:
    """Piece weights, ready to score words.  ``weights`` has starting, continuing pieces and the word end."""

    def __init__(self, start: list[bytes], inner: list[bytes], weights: np.ndarray):
        self.start, self.inner = start, inner
        split = len(start)
        with np.errstate(divide="ignore"):
            self.logs = np.log(np.concatenate([weights[:split] / weights[:split].sum(), weights[split:] / weights[split:].sum()]))
        self.tables = []
        for pieces, first in ((start, 0), (inner, split)):
            hashes = _hashes(pieces)
            order = np.argsort(hashes)
            present = np.zeros(1 << 20, bool)
            present[hashes >> np.uint64(44)] = True
            self.tables.append((hashes[order], order + first, present))
        self.lengths = sorted({1, *map(len, start), *map(len, inner)})

    def _arcs(self, letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """``(length, word rows, start positions, piece numbers)`` of all pieces found in the words."""
        count, width = letters.shape
        sums = np.zeros((width + 1, count), np.uint64)
        for i in range(width):
            sums[i + 1] = sums[i] * _BASE + letters[:, i] + np.uint64(1)
        for length in self.lengths[: np.searchsorted(self.lengths, width, side="right")]:
            power = np.uint64(pow(int(_BASE), length, 1 << 64))
            found = sums[length:] - sums[: width + 1 - length] * power
            for (hashes, numbers, present), rows in zip(self.tables, (slice(0, 1), slice(1, None))):
                place, word = np.nonzero(present[found[rows] >> np.uint64(44)])
                place += rows.start
                wanted = found[place, word]
                at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
                real = hashes[at] == wanted
                yield length, word[real], place[real], numbers[at[real]]

    def _forward(self, letters: np.ndarray):
        """The lengths of the arcs, their weights by length, start and word, the arcs, and the log sums up to each position."""
        count, width = letters.shape
        used = [arcs for arcs in self._arcs(letters.astype(np.uint64)) if len(arcs[1])]
        lengths = np.unique([1, *(length for length, *_ in used)])
        arcs = np.full((len(lengths), width, count), -np.inf)
        for length, word, place, number in used:
            arcs[np.searchsorted(lengths, length), place, word] = self.logs[number]
        ahead = np.full((width + 1, count), -np.inf)
        ahead[0] = 0
        for stop in range(1, width + 1):
            fit = lengths[: np.searchsorted(lengths, stop, side="right")]
            ahead[stop] = _log_sum(ahead[stop - fit] + arcs[np.arange(len(fit)), stop - fit])
        return lengths, arcs, used, ahead

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability, summed over all segmentations."""
        out = np.full(len(words), -np.inf)
        for rows, letters in _by_length(words):
            out[rows] = self._forward(letters)[-1][-1] + self.logs[-1]
        return out

    def expected_uses(self, words: list[bytes]) -> np.ndarray:
        """Expected number of uses of every piece, and of the word end, when each word occurs once."""
        uses = np.zeros(len(self.logs))
        for _, letters in _by_length(words):
            lengths, arcs, used, ahead = self._forward(letters)
            _, width, count = arcs.shape
            behind = np.full((width + 1, count), -np.inf)
            behind[width] = 0
            for begin in range(width - 1, -1, -1):
                fit = lengths[: np.searchsorted(lengths, width - begin, side="right")]
                behind[begin] = _log_sum(behind[begin + fit] + arcs[: len(fit), begin])
            for length, word, place, number in used:
                share = ahead[place, word] + self.logs[number] + behind[place + length, word] - ahead[width, word]
                uses += np.bincount(number, np.exp(share), len(uses))
            uses[-1] += count
        return uses


def _log_sum(rows: np.ndarray) -> np.ndarray:
    """Log of the summed exponentials over the first axis."""
    most = np.maximum(rows.max(axis=0), -1e300)
    with np.errstate(divide="ignore"):
        return most + np.log(np.exp(rows - most).sum(axis=0))


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and letters (one row per word) of words of equal length, in parts of bounded size."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        width = int(lengths[same[0]]) if len(same) else 0
        step = max(1, _CELLS // max(width, 1))
        for part in range(0, len(same) if width else 0, step):
            rows = same[part : part + step]
            letters = np.frombuffer(b"".join([words[i] for i in rows]), np.uint8)
            yield rows, letters.reshape(len(rows), width)
