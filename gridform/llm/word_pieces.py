"""Token counts by greedy longest match, in one pass over each word.

The vocabulary is a trie with two roots: pieces that open a word and pieces
that continue one. Each node has a failure link: where matching goes on when
the next character has no branch, once the pieces that are then certain are
taken off. How many pieces that takes is stored beside the link, so counting
a word's pieces needs neither a second look at a character nor the pieces.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import sentencepiece
from pyspark.sql import Column

from gridform.llm.texts import WordTable, per_text, words

#: Opens each word, and the pieces that may open one.
MARK = "▁"
OPENING, CONTINUING, NONE = 0, 1, -1


class PieceCounter:
    """Automaton over pieces; those that may open a word start with ``MARK``."""

    def __init__(self, pieces: list[str]):
        self.next: list[dict[str, int]] = [{}, {}]
        ends = [False, False]
        for piece in pieces:
            node = OPENING if piece.startswith(MARK) else CONTINUING
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    ends.append(False)
                node = self.next[node][char]
            ends[node] = True
        self.link, self.popped = [NONE] * len(ends), [0] * len(ends)
        queue = deque([OPENING, CONTINUING])
        while queue:
            node = queue.popleft()
            for char, child in self.next[node].items():
                queue.append(child)
                if ends[child]:
                    self.link[child], self.popped[child] = CONTINUING, 1
                    continue
                back, popped = self.link[node], self.popped[node]
                while back != NONE and char not in self.next[back]:
                    back, popped = self.link[back], popped + self.popped[back]
                if back != NONE:
                    self.link[child], self.popped[child] = self.next[back][char], popped

    def count(self, word: str) -> int:
        """Number of pieces of a word, or 0 if greedy matching gets stuck."""
        node, total = OPENING, 0
        for char in MARK + word:
            while (step := self.next[node].get(char)) is None:
                if self.link[node] == NONE:
                    return 0
                total += self.popped[node]
                node = self.link[node]
            node = step
        while node != CONTINUING:
            if self.link[node] == NONE:
                return 0
            total += self.popped[node]
            node = self.link[node]
        return total


def vocabulary_pieces(model: bytes) -> list[str]:
    """The ordinary pieces of a SentencePiece model file."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    special = lambda i: processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)
    return [processor.id_to_piece(i) for i in range(processor.get_piece_size()) if not special(i)]


def piece_counts(text: Column, pieces: list[str]) -> Column:
    """Struct of ``n_words``, ``n_tokens`` and ``n_unknown`` of each whole text.

    A word that the vocabulary can't spell by greedy longest match is one
    unknown token. Null and empty texts have zeros.
    """

    def prepare():
        counter = PieceCounter(pieces)

        def count(new: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            sizes = np.array([counter.count(w.decode("utf-8")) for w in new], dtype=np.int64)
            return np.zeros(0, dtype=np.int64), np.zeros(len(new), dtype=np.int64), sizes

        table = WordTable(count)

        def measure(texts: list[str | None]) -> list[tuple]:
            found = [table.figures[rows] for rows in table.number([words(t) for t in texts])]
            return [(len(n), int(n.sum() + (n == 0).sum()), int((n == 0).sum())) for n in found]

        return measure

    return per_text("n_words long, n_tokens long, n_unknown long", prepare)(text)
