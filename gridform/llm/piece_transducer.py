"""SentencePiece encoding as a shortest path, and exact decoding.

The vocabulary compiles to a weighted transducer from characters to piece ids:

- the normaliser maps a space to the space mark and puts one before the text;
- each piece is a path through a trie, whose weight is the piece's negative
  score;
- byte fallback is an arc over any one character, heavier than every piece.

Texts are composed with it: all arcs into all characters are found together,
one trie step at a time. The encoding is the path of least total weight (sum
along a path, minimum over paths). Apart from pieces for runs of spaces, no
piece used here runs on past a space or a line break. So texts are cut before
each run of spaces and at line breaks, and each different part is solved once.
Parts that begin alike have the same arcs and least paths up to where they
differ, so they are composed as one prefix tree.

The scores of a vocabulary that was made by merging pairs are the order of its
merges. There a state also remembers its last piece, and an arc may only follow
where no merge would have joined or split the two pieces earlier
(``MergeOrder``). That leaves one path, the one that merging in order gives.

Decoding joins the pieces' bytes. Any text comes back exactly: a space mark
that stands in a text itself is spelled in bytes.
"""

from __future__ import annotations

import re

import numpy as np
import sentencepiece
from pyspark.sql import Column
from sentencepiece import sentencepiece_model_pb2

from gridform.llm.texts import WordTable, per_text

MARK = "▁"
#: How much heavier than the heaviest piece a fallback character is.
FALLBACK = 10.0
#: Parts solved together hold so many bytes.
BLOCK_BYTES = 200_000
PART = re.compile(rb"(?: +|\n)[^ \n]*")


class MergeOrder:
    """Which pieces may stand side by side in a vocabulary that merges pairs in the order of their ranks.

    Every piece of more than one character came from a last merge of two others.
    Two pieces are neighbours in an encoding if, while both grew, no merge across
    their border was due before the merges that formed them. Of merges with
    equal rank the leftmost is due first.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        """``pieces`` has the id and rank of each piece; those that no text's merging ends with are left out."""
        size = max((i for i, _ in pieces.values()), default=0) + 1
        self.size = size
        self.formed = np.full(size, -1.0)  # characters were there from the start
        self.left, self.right = np.zeros((2, size), dtype=np.int64)
        self.reached = set()
        joins = {}
        for piece, (i, rank) in sorted(pieces.items(), key=lambda p: len(p[0])):
            last = self._last_merge(piece, pieces) if len(piece) > 1 else ()
            if last is None:
                continue
            self.reached.add(piece)
            if last:
                self.formed[i], self.left[i], self.right[i] = rank, *[pieces[p][0] for p in last]
            for cut in range(1, len(piece)):
                halves = piece[:cut], piece[cut:]
                if halves[0] in self.reached and halves[1] in self.reached:
                    joins[pieces[halves[0]][0] * size + pieces[halves[1]][0]] = rank
        keys = np.array(sorted(joins), dtype=np.int64)
        self.joins = np.append(keys, 2**62)
        self.ranks = np.append([joins[k] for k in keys.tolist()], np.inf)

    @staticmethod
    def _last_merge(piece: str, pieces: dict[str, tuple[int, float]]) -> tuple[str, str] | None:
        """The two pieces that merging leaves before it ends with ``piece``; None if it ends otherwise."""
        parts = list(piece)
        while True:
            due = [(pieces[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in pieces]
            if not due:
                return None
            if len(parts) == 2:
                return parts[0], parts[1]
            at = min(due)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def neighbours(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each ``second`` piece may follow its ``first``; -1 stands for anything that never merges."""
        allowed = np.ones(len(first), dtype=bool)
        rows = np.flatnonzero((first >= 0) & (second >= 0))
        a, b = first[rows], second[rows]
        a_until, b_until = np.full((2, len(rows)), np.inf)
        while len(rows):  # back in time from the whole pieces to the characters at the border
            key = a * self.size + b
            at = np.searchsorted(self.joins, key)
            due = np.where(self.joins[at] == key, self.ranks[at], np.inf)
            crossed = (due < a_until) & (due <= b_until)
            allowed[rows[crossed]] = False
            more = ~crossed & ((self.formed[a] >= 0) | (self.formed[b] >= 0))
            rows, a, b, a_until, b_until = (x[more] for x in (rows, a, b, a_until, b_until))
            undo = self.formed[b] >= self.formed[a]  # the second was formed later
            a_until, b_until = np.where(undo, a_until, self.formed[a]), np.where(undo, self.formed[b], b_until)
            a, b = np.where(undo, a, self.right[a]), np.where(undo, self.left[b], b)
        return allowed


def prefix_states(chars: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The prefix tree of texts that stand one after the other in ``chars``, with ``sizes`` characters each.

    Gives the state after each character, and by state, from 1, the place of
    its character and its depth. States are numbered by depth; 0 is the root. A
    text shares the states of the beginning that it has in common with the text before it.
    """
    first = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(chars))
    depth = place - first[text]
    before = np.maximum(text - 1, 0)
    differs = (text == 0) | (depth >= sizes[before]) | (chars[first[before] + depth] != chars)
    new = np.maximum.accumulate(np.where(differs, place, -1)) >= first[text]
    order = np.argsort(depth, kind="stable")
    reached = np.empty_like(place)
    reached[order] = np.cumsum(new[order])
    at = order[new[order]]
    return reached, at, depth[at] + 1


class PieceTransducer:
    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.bytes_from = next(i for i in ids if processor.is_byte(i))
        self.spelled = [b""] * len(ids)
        normal: dict[str, tuple[int, float]] = {}
        for i in ids:
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.spelled[i] = bytes([i - self.bytes_from])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) or MARK in piece.lstrip(MARK) or "\n" in piece):
                self.spelled[i] = piece.replace(MARK, " ").encode("utf-8")
                normal[piece] = i, -processor.get_score(i)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.order = MergeOrder(normal) if proto.trainer_spec.model_type == proto.trainer_spec.BPE else None
        self._compile({p: end for p, end in normal.items() if self.order is None or p in self.order.reached})

    def _compile(self, pieces: dict[str, tuple[int, float]]) -> None:
        """The trie as a sorted list of (node, character) keys, and the piece that each node completes.

        Pieces are read from their last character back, as a state of the prefix
        tree has one way back but many on. The root stands for byte fallback.
        """
        branches: dict[tuple[int, int], int] = {}
        ends: dict[int, tuple[int, float]] = {}
        for piece, end in pieces.items():
            node = 0
            for char in reversed(piece):
                node = branches.setdefault((node, ord(char)), len(branches) + 1)
            ends[node] = end
        keys = np.array([node << 21 | char for node, char in branches], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.children = np.append(keys[order], 2**62), np.append(np.array(list(branches.values()), dtype=np.int64)[order], 0)
        self.piece, self.weight = np.full(len(branches) + 1, -1), np.full(len(branches) + 1, np.inf)
        for node, (i, weight) in ends.items():
            self.piece[node], self.weight[node] = i, weight
        self.weight[0] = max((w for _, w in pieces.values()), default=0.0) + FALLBACK

    def _step(self, node: np.ndarray, char: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether the trie goes on from each node with its character, and the next node (else 0)."""
        key = node << 21 | char
        at = np.searchsorted(self.keys, key)
        live = self.keys[at] == key
        return live, np.where(live, self.children[at], 0)

    def _arcs(self, chars: np.ndarray, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, ...]:
        """(state, length, trie node) of every piece and fallback arc into each state, by state, the longest first.

        State 1 + i follows the character ``at[i]``, the ``depth[i]``-th of its part.
        """
        state = np.arange(len(at))
        node, length, found = np.zeros_like(state), 0, []
        alone = np.ones(len(at), dtype=bool)
        while len(state):
            live, node = self._step(node, chars[at[state] - length])
            state, node, length = state[live], node[live], length + 1
            done = self.piece[node] >= 0
            found.append((state[done], np.full(int(done.sum()), length), node[done]))
            if length == 1 and self.order:  # merging starts from characters, so only unknown ones fall back
                alone[state[done]] = False
            more = depth[state] > length
            state, node = state[more], node[more]
        fallen = np.flatnonzero(alone)
        found = [*found[::-1], (fallen, np.ones_like(fallen), np.zeros_like(fallen))]
        state, length, node = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(state, kind="stable")
        return state[order] + 1, length[order], node[order]

    def encode_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the least path through each part, one after the other, and their number by part.

        A part starts with the spaces or the line break that cut it off; other
        spaces don't occur in it. Parts that follow each other share the states
        of their common beginning, so sorted parts take the least work.
        """
        if not parts:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        joined = b"".join(parts)
        codes = np.frombuffer(joined.decode("utf-8").encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        opens_char = np.frombuffer(joined, dtype=np.uint8) & 0xC0 != 0x80
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        sizes = np.add.reduceat(opens_char, np.cumsum(lengths) - lengths, dtype=np.int64)
        chars = np.where(codes == 0x20, ord(MARK), np.where(codes == ord(MARK), 2**21 - 1, codes))
        reached, at, depth = prefix_states(chars, sizes)
        end, length, node = self._arcs(chars, at, depth)
        start = np.where(depth[end - 1] == length, 0, reached[at[end - 1] - length])
        piece, weight = self.piece[node], self.weight[node]

        # By depth, each state takes its least arc; of equal paths the longest last piece wins.
        best, arc, last = np.zeros(len(at) + 1), np.zeros(len(at) + 1, dtype=np.int64), np.full(len(at) + 1, -1)
        opens = np.searchsorted(end, np.arange(1, len(at) + 2))
        bounds = np.searchsorted(depth, np.arange(1, int(sizes.max()) + 2))
        for first, until in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            low, high = opens[first], opens[until]
            total = best[start[low:high]] + weight[low:high]
            if self.order:
                total[~self.order.neighbours(last[start[low:high]], piece[low:high])] = np.inf
            least = np.minimum.reduceat(total, opens[first:until] - low)
            hit = low + np.flatnonzero(total == np.repeat(least, np.diff(opens[first : until + 1])))
            hit = hit[np.diff(end[hit], prepend=0) > 0]
            best[first + 1 : until + 1], arc[first + 1 : until + 1], last[first + 1 : until + 1] = least, hit, piece[hit]
        return self._spell(reached[np.cumsum(sizes) - 1], start[arc], last, np.append(0, codes[at]))

    def _spell(self, state: np.ndarray, before: np.ndarray, last: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids on the paths to each ``state``, and their number; fallback arcs give the bytes of their character.

        ``before``, ``last`` and ``codes`` have the state before each state, the piece between them and its last character.
        """
        width = np.where(last < 0, 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000), 1)
        steps, part = [], np.arange(len(state))
        while len(state):
            steps.append((part, state))
            state = before[state]
            part, state = part[state > 0], state[state > 0]
        part, state = (np.concatenate(x) for x in zip(*steps[::-1], strict=True))
        order = np.argsort(part, kind="stable")
        part, state = part[order], state[order]
        ids = np.repeat(last[state], width[state])
        fallen = codes[state[last[state] < 0]].astype("<u4").tobytes().decode("utf-32-le")
        ids[ids < 0] = self.bytes_from + np.frombuffer(fallen.encode("utf-8"), dtype=np.uint8).astype(np.int64)
        return ids, np.bincount(part, weights=width[state]).astype(np.int64)

    def encoder(self):
        """A function from a list of texts to their arrays of piece ids."""

        def compute(new: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """In sorted blocks, as the arcs of all parts at once would take many times their size."""
            order = sorted(range(len(new)), key=new.__getitem__)
            parts = [new[i] for i in order]
            block = np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(parts)]
            solved = [self.encode_parts(parts[low:high]) for low, high in zip(cuts, cuts[1:])]
            ids, sizes = (np.concatenate(x) for x in zip(*solved, strict=True))
            back = np.argsort(np.repeat(order, sizes), kind="stable")
            return ids[back].astype(np.int32), sizes[np.argsort(order)], np.zeros(len(new), dtype=np.int8)

        table = WordTable(compute)

        def encode(texts: list[str | None]) -> list[np.ndarray]:
            parts = [PART.findall(b" " + t.encode("utf-8")) if t else [] for t in texts]
            return [table.values(rows) for rows in table.number(parts)]

        return encode

    def decode(self, ids) -> str:
        """The text that ``ids`` encode."""
        return b"".join([self.spelled[i] for i in ids])[1:].decode("utf-8")


def encoded(text: Column, model: bytes) -> Column:
    """Struct of ``pieces`` (ids of the whole text) and ``exact`` (whether they decode to it).

    ``model`` is a SentencePiece model file with byte fallback. Null and empty
    texts have no pieces.
    """

    transducer = PieceTransducer(model)

    def prepare():
        encode = transducer.encoder()
        return lambda texts: [(ids, transducer.decode(ids.tolist()) == (t or "")) for t, ids in zip(texts, encode(texts), strict=True)]

    return per_text("pieces array<int>, exact boolean", prepare)(text)
