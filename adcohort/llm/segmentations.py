"""Sampled sentencepiece segmentations without repetition, and their decoding.

All ways to cut a text into pieces form a lattice; a piece of merge rank r has
a probability in proportion to 1 / r (Zipf's law), sharpened by ``alpha``.  The
search perturbs sets of segmentations with Gumbel noise and always splits the
set with the greatest value next (A*): one segmentation takes the value, and
what is left of the set gets a lesser one.  The first k segmentations found so
are a sample without replacement, each with its probability of being included.

No piece runs across the start of a word, so a set splits word by word.  The
different words of many rows are solved together, each once.  The noise is seeded by
the row's key: a task that runs again draws the same sample.

Defined results for odd rows: a null or empty text has one segmentation, of no
pieces; a text with fewer ways to cut it than asked for yields those there are;
rows with equal key and text get equal samples, and null keys count as zero;
extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from math import expm1, log
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcohort.llm.arrow_text import runs
from adcohort.sources.tables import read_table

WORD_START = "▁"

#: Bytes of the texts whose words are solved together.
SOLVED_BYTES = 1 << 20

#: A cut of a word: where its pieces end, and their ids.
Cut = tuple[tuple[int, ...], list[int]]

#: A tree of cuts: the nodes that follow each node, by the end of the next piece,
#: and of the cuts through each node the share that is not in the tree.
Tree = tuple[list[dict[int, int]], list[float]]


class Words:
    """The lattices of different words, laid end to end with one place after each word.

    ``bounds`` parts the pieces by the place where they begin; a piece has an end, an id
    (-1 - letter for a letter spelled in bytes) and its probability there.  ``step`` is
    the piece by which the likeliest cut goes on from a place, and ``others`` the share
    of all other cuts.  ``best`` holds the likeliest cut of every word, parted by ``best_bounds``.
    """

    def __init__(self, begins: np.ndarray, stops: np.ndarray, log_shares: np.ndarray, bounds: np.ndarray,
                 ends: np.ndarray, pieces: np.ndarray, shares: np.ndarray, step: np.ndarray, others: np.ndarray):
        self.log_shares, self.word_others = log_shares, others[begins]
        found, word, place = [], np.arange(len(begins)), begins
        while len(word):
            found.append((word, pieces[step[place]]))
            place = ends[step[place]]
            on = np.flatnonzero(place < stops[word])
            word, place = word[on], place[on]
        word, best = map(np.concatenate, zip(*found))
        self.best = best[np.argsort(word, kind="stable")]
        self.best_bounds = np.concatenate(([0], np.cumsum(np.bincount(word))))
        # Draws look at single values, which views give faster than arrays.
        self.begins, self.stops, self.bounds, self.ends, self.pieces, self.shares, self.step, self.others = map(
            memoryview, (begins, stops, bounds, ends, pieces, shares, step, others))

    def usual(self, text: np.ndarray) -> tuple[list[int], list[int]]:
        """The likeliest pieces of a text given by its words, and where each word's begin."""
        begins = self.best_bounds[text]
        counts = self.best_bounds[text + 1] - begins
        ends = np.cumsum(counts)
        return (self.best[np.repeat(begins - ends + counts, counts) + np.arange(ends[-1])].tolist(),
                [0, *ends.tolist()])

    def likeliest(self, word: int) -> tuple[int, ...]:
        """The ends of the pieces of the likeliest cut."""
        i, found = self.begins[word], []
        while i < self.stops[word]:
            i = self.ends[self.step[i]]
            found.append(i)
        return tuple(found)

    def unlikely(self, word: int, draw: Callable[[], float]) -> tuple[Cut, float]:
        """``other`` for the tree of the likeliest cut alone."""
        bounds, places, shares, others = self.bounds, self.ends, self.shares, self.others
        i, stop, usual = self.begins[word], self.stops[word], True
        ends, ids, log_share = [], [], 0.0
        while i < stop:
            own, aim = (self.step[i], draw() * others[i]) if usual else (-1, draw())
            for k in range(bounds[i], bounds[i + 1]):
                mass = shares[k] * others[places[k]] if k == own else shares[k]
                if mass > 0:
                    chosen = k
                    aim -= mass
                    if aim < 0:
                        break
            usual = chosen == own
            i = places[chosen]
            ids.append(self.pieces[chosen])
            ends.append(i)
            log_share += log(shares[chosen])
        return (tuple(ends), ids), log_share

    def tree(self, word: int, cuts: list[tuple[int, ...]]) -> Tree:
        """The tree of ``cuts``, each given by the ends of its pieces."""
        nodes, places = [{}], [self.begins[word]]
        for cut in cuts:
            node = 0
            for end in cut:
                if end not in nodes[node]:
                    nodes[node][end] = len(nodes)
                    nodes.append({})
                    places.append(end)
                node = nodes[node][end]
        shares = [0.0] * len(nodes)
        for node in range(len(nodes) - 1, -1, -1):
            if after := nodes[node]:
                i = places[node]
                shares[node] = sum(
                    self.shares[k] * shares[after[self.ends[k]]] if self.ends[k] in after else self.shares[k]
                    for k in range(self.bounds[i], self.bounds[i + 1]))
        return nodes, shares

    def other(self, word: int, tree: Tree, draw: Callable[[], float]) -> tuple[Cut, float]:
        """A cut of ``word`` outside ``tree``, drawn by probability, and its log share."""
        nodes, left = tree
        ends, ids, log_share, i, node = [], [], 0.0, self.begins[word], 0
        while i < self.stops[word]:
            after = {} if node is None else nodes[node]
            aim = draw() * (1.0 if node is None else left[node])
            for k in range(self.bounds[i], self.bounds[i + 1]):
                mass = self.shares[k] * left[after[self.ends[k]]] if self.ends[k] in after else self.shares[k]
                if mass > 0:
                    chosen = k
                    aim -= mass
                    if aim < 0:
                        break
            i = self.ends[chosen]
            ids.append(self.pieces[chosen])
            ends.append(i)
            log_share += log(self.shares[chosen])
            node = after.get(i)
        return (tuple(ends), ids), log_share


class Trie:
    """Finds all pieces that begin at any of many places at once."""

    def __init__(self, pieces: dict[str, int]):
        nodes = {"": 0}
        for piece in pieces:
            for j in range(1, len(piece) + 1):
                nodes.setdefault(piece[:j], len(nodes))
        letters = {letter: k for k, letter in enumerate(dict.fromkeys("".join(pieces)), 1)}
        self.letters = np.zeros(max(map(ord, letters)) + 2, np.int32)
        self.letters[[ord(x) for x in letters]] = list(letters.values())
        self.piece = np.array([pieces.get(x, -1) for x in nodes], np.int32)
        after: dict[int, list[tuple[int, int]]] = {}
        for text, node in nodes.items():
            if text:
                after.setdefault(nodes[text[:-1]], []).append((letters[text[-1]], node))
        # The node that follows another by a letter stands at the other's own shift plus the letter.
        room = 8 * len(nodes)
        self.shift = np.zeros(len(nodes), np.int32)
        self.before = np.full(room + len(letters) + 1, -1, np.int32)
        self.node = np.zeros(len(self.before), np.int32)
        taken = bytearray(len(self.before))
        for node, follow in sorted(after.items(), key=lambda x: -len(x[1])):
            shift = 8 * node
            while any(taken[shift + letter] for letter, _ in follow):
                shift = (shift + 1) % room
            self.shift[node] = shift
            for letter, next_node in follow:
                taken[shift + letter] = 1
                self.before[shift + letter], self.node[shift + letter] = node, next_node

    def find(self, text: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and id of the pieces, shorter ones first; none holds a letter 0."""
        letters = self.letters[np.minimum(text, len(self.letters) - 1)]
        letters[text == 0] = 0
        node, length, found = np.zeros(len(places), np.int32), 0, []
        while len(places):
            slot = self.shift[node] + letters[places + length]
            some = np.flatnonzero(self.before[slot] == node)
            places, node, length = places[some], self.node[slot[some]], length + 1
            piece = self.piece[node]
            whole = np.flatnonzero(piece >= 0)
            found.append((places[whole], places[whole] + length, piece[whole]))
        return tuple(map(np.concatenate, zip(*found)))


class Lattice:
    """Segmentations of texts under one vocabulary, drawn and joined again."""

    def __init__(self, model_file: str, alpha: float):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        pieces: dict[str, int] = {}
        self.bytes, self.shown = {}, [""] * n
        scale = log(n)
        # The last weight is that of a letter spelled in bytes.
        self.weights = np.full(n + 1, -alpha * log(n * scale))
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes[value] = i
                self.shown[i] = chr(value) if value < 128 else chr(0xDC00 + value)
            elif not (model.is_control(i) or model.is_unknown(i)):
                rank = min(n, 1 - model.get_score(i))
                pieces[piece] = i
                self.weights[i] = -alpha * log(rank * scale)
                self.shown[i] = piece.replace(WORD_START, " ")
        self.trie = Trie(pieces)
        self.words = re.compile(f"{WORD_START}+[^{WORD_START}\n]*|[^{WORD_START}\n]+|\n")

    def edges(self, text: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``Trie.find`` in order of places; a letter that is no piece is spelled in bytes, as the last choice."""
        begins, ends, pieces = self.trie.find(text, places)
        spelled = np.ones(len(text), bool)
        spelled[begins[ends == begins + 1]] = False
        spelled = places[spelled[places]]
        begins = np.concatenate((begins, spelled))
        order = np.argsort(begins, kind="stable")
        return (begins[order], np.concatenate((ends, spelled + 1))[order],
                np.concatenate((pieces, -1 - text[spelled].astype(np.int32)))[order])

    def solve(self, texts: list[str]) -> Words:
        """The lattices of some words, solved for all at once from their ends.

        Shares of other cuts are sums of theirs, never differences from 1, so that the
        rarest cut keeps its share and a word without another cut has exactly none.
        """
        text = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        stops = np.cumsum(sizes + 1) - 1
        left = np.repeat(stops, sizes + 1) - np.arange(len(text))
        begins, ends, pieces = self.edges(text, np.flatnonzero(left))
        weights = self.weights[np.maximum(pieces, -1)]
        rest, top, others = np.zeros((3, len(text)))
        step = np.zeros(len(text), np.int64)
        # Places with equally many letters left in their words do not depend on each other.
        far = left[begins].astype(np.min_scalar_type(int(left.max())))
        order = np.argsort(far, kind="stable")
        place, end, weight = begins[order], ends[order], weights[order]
        new = np.flatnonzero(np.diff(place, prepend=-1))
        parts = np.concatenate(([0], np.cumsum(np.bincount(far))[1:]))
        firsts = np.searchsorted(new, parts)
        counts = np.diff(new, append=len(place))
        for a, b, c, d in zip(parts[:-1].tolist(), parts[1:].tolist(), firsts[:-1].tolist(), firsts[1:].tolist()):
            first, count, j, w = new[c:d] - a, counts[c:d], end[a:b], weight[a:b]
            here = place[new[c:d]]
            values = w + top[j]
            top[here] = most = np.maximum.reduceat(values, first)
            likeliest = np.flatnonzero(values == np.repeat(most, count))
            own = likeliest[np.searchsorted(likeliest, first)]
            step[here] = order[a + own]
            logs = w + rest[j]
            most = np.maximum.reduceat(logs, first)
            masses = np.exp(logs - np.repeat(most, count))
            total = np.add.reduceat(masses, first)
            rest[here] = most + np.log(total)
            masses[own] *= others[j[own]]
            others[here] = np.add.reduceat(masses, first) / total
        starts = stops - sizes
        share = others[starts]
        log_shares = np.where(share < 0.5, np.log1p(-np.minimum(share, 0.5)), top[starts] - rest[starts])
        return Words(starts, stops, log_shares, np.searchsorted(begins, np.arange(len(text) + 1)), ends, pieces,
                     np.exp(weights + rest[ends] - rest[begins]), step, others)

    def split(self, texts: list[str]) -> tuple[Words | None, list[np.ndarray]]:
        """The different words of some texts, and each text as a row of their numbers."""
        parts = [self.words.findall(WORD_START + text.replace(" ", WORD_START)) if text else [] for text in texts]
        numbers = {word: k for k, word in enumerate(dict.fromkeys(chain.from_iterable(parts)))}
        return (self.solve(list(numbers)) if numbers else None,
                [np.fromiter(map(numbers.__getitem__, some), np.int64, len(some)) for some in parts])

    def sample(self, text: str, key: int, k: int) -> list[tuple[list[int], float, float]]:
        """Up to ``k`` different segmentations: piece ids, log probability, inclusion."""
        words, (row,) = self.split([text])
        return self.draw(words, row, key, k)

    def draw(self, words: Words | None, text: np.ndarray, key: int, k: int) -> list[tuple[list[int], float, float]]:
        """``sample`` for a text given by the numbers of its words."""
        n = len(text)
        if not n:
            return [([], 0.0, 1.0)]
        random, draw = np.random.default_rng(key & (1 << 64) - 1), Random(key).random
        likeliest, others = words.log_shares[text], words.word_others[text]
        draws: list[tuple[dict[int, Cut], np.ndarray]] = []
        # Sets not split yet: value, number, first word that is open, draw it stems
        # from, and the cuts of that word which are taken.
        open_sets: list[tuple] = [(-random.gumbel(), 0, 0, None, [])]
        made = 0
        while open_sets and len(draws) < k:
            value, _, first, parent, taken = heapq.heappop(open_sets)
            value = -value
            cuts = {} if parent is None else {i: c for i, c in draws[parent][0].items() if i < first}
            logs, left = likeliest.copy(), others.copy()
            if parent is not None:
                logs[:first] = draws[parent][1][:first]
            unusual = (first + np.flatnonzero(random.random(n - first) < others[first:])).tolist()
            if taken and (not unusual or unusual[0] != first):
                unusual.insert(0, first)
            for i, word in zip(unusual, text[unusual].tolist()):
                if i == first and taken:
                    cuts[i], logs[i] = words.other(word, words.tree(word, taken), draw)
                    left[i] = words.tree(word, [*taken, cuts[i][0]])[1][0]
                else:
                    cuts[i], log_share = words.unlikely(word, draw)
                    logs[i], left[i] = log_share, -expm1(log_share)
            before = np.concatenate(([0.0], np.cumsum(logs)[:-1]))[first:]
            some = np.flatnonzero(left[first:] > 0)
            noise = before[some] + np.log(left[first:][some]) + random.gumbel(size=len(some))
            values = -np.logaddexp(-value, -noise)
            for a in np.argsort(-values)[:k - len(draws)].tolist():
                i = first + int(some[a])
                made += 1
                heapq.heappush(open_sets, (-values[a], made, i, len(draws), [
                    *(taken if i == first else []), cuts[i][0] if i in cuts else words.likeliest(text[i])]))
            draws.append((cuts, logs))
        limit = -open_sets[0][0] if open_sets else -np.inf
        usual, begins = words.usual(text)
        out = []
        for cuts, logs in draws:
            ids, at = [], 0
            for i in sorted(cuts):
                ids += usual[at:begins[i]]
                ids += cuts[i][1]
                at = begins[i + 1]
            ids += usual[at:]
            total = float(logs.sum())
            out.append((self.spell(ids), total, float(-np.expm1(-np.exp(min(700.0, total - limit))))))
        return out

    def spell(self, pieces: list[int]) -> list[int]:
        """``pieces`` with the bytes of the letters that are none."""
        if min(pieces) >= 0:
            return pieces
        return [i for piece in pieces for i in (
            (piece,) if piece >= 0 else map(self.bytes.__getitem__, chr(-1 - piece).encode()))]

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces spell."""
        text = "".join(map(self.shown.__getitem__, ids))[1:]
        return text if text.isascii() else text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_lattice(model_file: str, alpha: float) -> Lattice:
    return Lattice(model_file, alpha)


def sample_segmentations(docs: DataFrame, model_file: str, samples: int = 3, alpha: float = 1.5) -> DataFrame:
    """One row per document (doc_id, text) and sampled segmentation.

    ``decoded`` tells whether the pieces spell the text again.  The word-start
    sign itself, if a text holds it, decodes to a blank.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = load_lattice(model_file, alpha)
        for batch in batches:
            for begin, end in runs(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), SOLVED_BYTES):
                part = batch.slice(begin, end - begin)
                rows = []
                ids = []
                texts = part.column("text").to_pylist()
                words, numbers = lattice.split(texts)
                for doc_id, text, row in zip(part.column("doc_id").to_pylist(), texts, numbers):
                    plain = text.replace(WORD_START, " ")
                    for k, (pieces, log_probability, inclusion) in enumerate(
                            lattice.draw(words, row, doc_id or 0, samples)):
                        ids.append(np.array(pieces, np.int32))
                        rows.append((doc_id, k, len(pieces), log_probability, inclusion,
                                     lattice.decode(pieces) == plain))
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.bool_())
                ends = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, t) for c, t in zip(zip(*rows), kinds)),
                     pa.ListArray.from_arrays(ends, np.concatenate(ids))],
                    ["doc_id", "sample", "n_pieces", "log_probability", "inclusion", "decoded", "pieces"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encode, "doc_id long, sample int, n_pieces int, log_probability double, inclusion double, "
                "decoded boolean, pieces array<int>")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Three sampled segmentations of every document, with inclusion scores."""
    return sample_segmentations(read_table(spark, folder, "documents"), default_model())
