"""Token counts of every prefix of a text, for byte-pair vocabularies that mark word ends.

A dynamic program over each word keeps, for every prefix, the one token that can come last:
it must follow the last token of what is left before it exactly as merging would have it.
One more than the count there is the prefix's own count, so a word is walked once and no
prefix is encoded again.  The stored counts then tell how many tokens a cut text has, or how
much of a text fits a budget.  Words are handled many at a time, and each task remembers
those that it has met.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatlens.llm.words import Words, bounded, words_of
from chatlens.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
MOST_TOKENS = 2048
#: Characters of words that a task remembers before it starts anew.
_REMEMBERED_CHARS = 50_000_000
#: Longer words are walked on their own: many at a time would wait for the longest.
_LONG_WORD = 128
#: The vocabulary's splitting rule cuts these off only once they are complete.
_CONTRACTION = re.compile(r"'(?:s|t|re|ve|m|ll|d)")
_NEVER = 1 << 40


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the given ranges, one range after another."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


class PrefixCounter:
    """Counts tokens of all prefixes of words, as the tokenizer given as JSON would encode them alone."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.normal = cache(self.normalize)
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        stored = json.loads(vocabulary)
        special = "|".join(re.escape(t["content"]) for t in stored["added_tokens"])
        self.special = re.compile(f"({special})")
        self.apart = re.compile(f"{special}|['\\s]")
        model = stored["model"]
        self.tokens, self.end = model["vocab"], model["end_of_word_suffix"]

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, both = (np.array([self.tokens[t] for t in x]) for x in zip(*((a, b, a + b) for a, b in merges)))
        self.made = np.full(max(self.tokens.values()) + 1, -1)  # when merging makes a token, and of what
        self.left, self.right = self.made.copy(), self.made.copy()
        self.made[both], self.left[both], self.right[both] = np.arange(len(merges)), left, right
        key = left * len(self.made) + right
        self.when = np.argsort(key)
        self.merged = key[self.when]

        # Beginnings of tokens form a tree: a node and a next character lead to another node, or to none (0).
        # Nodes are numbered by length, beginnings that lead on first, so that the others need no row.
        texts = {token.removesuffix(self.end) for token in self.tokens}
        more = {text[:k] for text in texts for k in range(len(text))}
        nodes = {text: number for number, text in enumerate([*sorted(more, key=len), *(texts - more)])}
        self.letter = np.zeros(1 << 16, dtype=np.int64)
        letters = sorted({text[-1] for text in nodes if text})
        self.letter[[ord(c) for c in letters]] = np.arange(len(letters))
        self.next = np.zeros((len(more), len(letters)), dtype=np.int32)
        for text, number in nodes.items():
            if text:
                self.next[nodes[text[:-1]], self.letter[ord(text[-1])]] = number
        self.plain = np.array([self.tokens.get(text, -1) for text in nodes])
        self.ended = np.array([self.tokens.get(text + self.end, -1) for text in nodes])
        self.longest = max(map(len, texts))
        self.follows_one = cache(lambda a, b: bool(self.follows(np.array([a]), np.array([b]))[0]))

    def follows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the characters of tokens a and b ends with just these two.

        Merging is undone from its end.  The tokens on both sides of the border would have
        merged if that comes before either of them became part of a larger one; of equal
        merges, the left one comes first.
        """
        out = np.ones(len(a), dtype=bool)
        at = np.arange(len(a))
        until_a = until_b = np.full(len(a), _NEVER)
        while len(at):
            key = a * len(self.made) + b
            found = np.minimum(np.searchsorted(self.merged, key), len(self.merged) - 1)
            joined = np.where(self.merged[found] == key, self.when[found], _NEVER)
            crossed = (joined < until_a) & (joined <= until_b) & (joined < _NEVER)
            out[at[crossed]] = False
            made_a, made_b = self.made[a], self.made[b]
            go = ~crossed & ((made_a >= 0) | (made_b >= 0))
            first = made_a > made_b
            until_a, until_b = np.where(first, made_a, until_a)[go], np.where(first, until_b, made_b)[go]
            a, b, at = np.where(first, self.right[a], a)[go], np.where(first, b, self.left[b])[go], at[go]
        return out

    def _pieces(self, chars: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Tokens of every prefix of many pieces, each prefix taken as a whole word."""
        border = np.repeat(np.cumsum(size), size)
        depth = np.arange(len(chars)) - border + np.repeat(size, size)
        chars = self.letter[chars]
        start, node, found = np.arange(len(chars)), np.zeros(len(chars), dtype=np.int64), []
        for length in range(self.longest):
            on = (node < len(self.next)) & (start + length < border[start])
            start = start[on]
            node = self.next[node[on], chars[start + length]]
            start, node = start[node > 0], node[node > 0]
            found.append((start + length, start, node))
        last, inner, whole = (np.zeros(len(chars), dtype=np.int64) for _ in range(3))
        lists = []
        for names, count in ((self.plain, inner), (self.ended, whole)):
            # Tokens that may come last, by where they end, the longest first.
            some = [(end[names[node] >= 0], start[names[node] >= 0], names[node[names[node] >= 0]]) for end, start, node in found]
            first = np.r_[0, np.cumsum(sum(np.bincount(end, minlength=len(chars)) for end, _, _ in some))]
            free, begins, tokens = first[:-1].copy(), *np.zeros((2, first[-1]), dtype=np.int64)
            for end, start, token in reversed(some):
                begins[free[end]], tokens[free[end]] = start, token
                free[end] += 1
            lists.append((begins, tokens, first, count))
        by_depth = np.argsort(depth.astype(np.int16) if len(chars) and depth.max() < 1 << 15 else depth, kind="stable")
        for ends in np.split(by_depth, np.cumsum(np.bincount(depth))[:-1]):
            for start, token, first, count in lists:
                open_ends, at = ends, first[ends]
                while len(open_ends):
                    begin = start[at]
                    # Exactly one token can come last, so the only one left needs no test.
                    fits = (depth[begin] == 0) | (at + 1 == first[open_ends + 1])
                    test = np.flatnonzero(~fits)
                    fits[test] = self.follows(last[begin[test] - 1], token[at[test]])
                    done, begin = open_ends[fits], begin[fits]
                    count[done] = np.where(depth[begin] == 0, 0, inner[begin - 1]) + 1
                    if count is inner:
                        last[done] = token[at[fits]]
                    open_ends, at = open_ends[~fits], at[~fits] + 1
        return whole

    def _plain_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each prefix of words whose characters are normalized one by one, word after word."""
        normal = self.normalize(" ".join(words))
        known: dict[str, int] = {}
        which = np.array([known.setdefault(piece, len(known)) for piece, _ in self.split(normal)])
        size = np.array([len(piece) for piece in known])
        chars = np.frombuffer("".join(known).encode("utf-16-le"), dtype=np.uint16).astype(np.int64)
        whole = self._pieces(chars, size)[ranges((np.cumsum(size) - size)[which], size[which])]
        ends = np.cumsum(size[which])
        tokens = whole[ends - 1]
        whole += np.repeat(np.cumsum(tokens) - tokens, size[which])
        text = np.frombuffer(normal.encode(), dtype=np.uint8)
        text = text[text != 0x20]
        whole = whole[np.r_[(text[1:] & 0xC0) != 0x80, True]]
        length = np.array([len(word) for word in words])
        before = np.r_[0, whole[np.cumsum(length)[:-1] - 1]]
        return whole - np.repeat(before, length)

    def many(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each prefix of many words without white space, word after word, and each word's characters."""
        plain = np.array([
            len(w) <= _LONG_WORD
            and (w.isascii() or (unicodedata.is_normalized("NFC", w) and len(w) == len(w.lower())))
            and not self.apart.search(w)
            for w in words
        ])
        length = np.array([len(w) for w in words])
        first = np.cumsum(length) - length
        out = np.zeros(length.sum(), dtype=np.int32)
        if plain.any():
            out[ranges(first[plain], length[plain])] = self._plain_words([w for w, p in zip(words, plain) if p])
        for k in np.flatnonzero(~plain):
            out[first[k] : first[k] + length[k]] = self.one(words[k])[1:]
        return out, length

    @cache
    def _piece(self, piece: str) -> list[int]:
        """Tokens of each prefix of one piece, taken as a whole word; the empty one has none."""
        last, inner, whole = [-1], [0], [0]
        for end in range(1, len(piece) + 1):
            found = [None, None]
            for start in range(max(0, end - self.longest), end):
                for k, token in enumerate((piece[start:end], piece[start:end] + self.end)):
                    number = self.tokens.get(token)
                    if found[k] is None and number is not None and (not start or self.follows_one(last[start], number)):
                        found[k] = number, inner[start] + 1
            last.append(found[0][0])
            inner.append(found[0][1])
            whole.append(found[1][1])
        return whole

    def _normalized(self, text: str) -> tuple[str, list[int | None]]:
        """The normalized text, and its length at each prefix; None inside characters that combine."""
        groups: list[str] = []
        for c in text:
            space = self.normal(c) == " "  # neighbouring ones would become one
            if groups and not space and (unicodedata.combining(c) or self.normal(groups[-1] + c) != self.normal(groups[-1]) + self.normal(c)):
                groups[-1] += c
            else:
                groups.append(c)
        normal = list(map(self.normal, groups))
        lengths: list[int | None] = [0]
        for group, total in zip(groups, accumulate(map(len, normal))):
            lengths += [None] * (len(group) - 1) + [total]
        return "".join(normal), lengths

    def one(self, word: str) -> list[int]:
        """Tokens of each prefix of any word without white space, the empty one included.

        A prefix that ends inside a contraction, a special token or a composed character is
        split otherwise than the whole word; the tokenizer encodes it from the piece before
        its last one.
        """
        out: list[int | None] = [0]
        starts, before = [0], [0]  # pieces: where they begin in the word, and the tokens before them
        for k, text in enumerate(self.special.split(word)):
            begin, total = len(out) - 1, out[-1]
            if k % 2:
                out += [None] * (len(text) - 1) + [total + 1]
                starts.append(begin + len(text))
                before.append(total + 1)
                continue
            normal, lengths = self._normalized(text)
            place = {length: p for p, length in enumerate(lengths) if length is not None}
            at: list[int | None] = [total]
            for piece, (start, end) in self.split(normal):
                at += [total] * (start + 1 - len(at))
                if start in place:
                    starts.append(begin + place[start])
                    before.append(total)
                tokens = self._piece(piece)
                at += [total + tokens[b] for b in accumulate(len(c.encode()) for c in normal[start:end])]
                if _CONTRACTION.fullmatch(normal[start:end]):
                    at[start + 1 : end] = [None] * (end - start - 1)
                total = at[end]
            at += [total] * (len(normal) + 1 - len(at))
            out += [None if n is None else at[n] for n in lengths[1:]]
        for p, count in enumerate(out):
            if count is None:
                piece = max(0, bisect_left(starts, p) - 2)
                out[p] = before[piece] + len(self.tokenizer.encode(word[starts[piece] : p], add_special_tokens=False).ids)
        return out


class Remembered:
    """Prefix counts of the words that a task has met, by the words' names."""

    def __init__(self, counter: PrefixCounter):
        self.counter = counter
        self.forget()

    def forget(self) -> None:
        self.name = np.zeros(0, dtype=np.uint64)
        self.first = self.length = np.zeros(0, dtype=np.int64)
        self.counts = np.zeros(0, dtype=np.int32)

    def learn(self, words: Words) -> None:
        """Count the words that are new."""
        if len(self.counts) > _REMEMBERED_CHARS:
            self.forget()
        name, at = np.unique(words.hash, return_index=True)
        new = ~np.isin(name, self.name, assume_unique=True)
        if new.any():
            data, at = words.data.tobytes(), at[new]
            texts = [data[i:j].decode() for i, j in zip(words.start[at].tolist(), words.end[at].tolist())]
            counts, length = self.counter.many(texts)
            name = np.r_[self.name, name[new]]
            order = np.argsort(name)
            self.first = np.r_[self.first, len(self.counts) + np.cumsum(length) - length][order]
            self.name, self.length = name[order], np.r_[self.length, length][order]
            self.counts = np.r_[self.counts, counts]

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Tokens of each prefix of each text, the empty one included."""
        words = words_of(texts)
        self.learn(words)
        which = np.searchsorted(self.name, words.hash)
        length, first = self.length[which], self.first[which]
        tokens = self.counts[first + length - 1].astype(np.int64)
        border = np.r_[0, np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy() + 1)]
        owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
        total = np.r_[0, np.cumsum(tokens)]
        before = total[:-1] - total[words.first[owner]]
        # Where each word's first character leads: every text has one place more, for its empty prefix.
        place = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)][words.start] + owner + 1
        out = np.zeros(border[-1], dtype=np.int64)
        out[place + length - 1] = tokens
        out = np.cumsum(out)
        out -= np.repeat(total[words.first[:-1]], np.diff(border))
        out[ranges(place, length)] = np.repeat(before, length) + self.counts[ranges(first, length)]
        return pa.ListArray.from_arrays(pa.array(border, pa.int32()), pa.array(out, pa.int32()))


def _prefixes(vocabulary: str):
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(PrefixCounter(vocabulary))
        for whole in batches:
            for batch in bounded(whole):
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], known.of_texts(batch["text"])], names=["doc_id", "text", "prefix_tokens"])

    return prefixes


def prefix_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts of every prefix of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  ``vocabulary`` is the
    tokenizer as JSON.  Returns ``doc_id``, ``text`` and ``prefix_tokens``: entry p is the
    number of tokens of the first p characters, so entry 0 is 0 and the last one is that of the
    whole text.  No tokens for begin and end are added.  Null and empty texts have one entry.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_prefixes(vocabulary), "doc_id long, text string, prefix_tokens array<int>")


def tokens_of_first(characters: Column | int, counts: str = "prefix_tokens") -> Column:
    """Number of tokens that a text has once it is cut to so many characters."""
    most = F.size(counts) - 1
    return F.get(counts, F.least(most, F.lit(characters) if isinstance(characters, int) else characters))


def characters_within(budget: int, counts: str = "prefix_tokens") -> Column:
    """Length of the longest prefix that has at most ``budget`` tokens."""
    return F.size(counts) - F.array_position(F.reverse(F.transform(counts, lambda n: n <= budget)), True)


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``MOST_TOKENS`` tokens.

    ``vocabulary`` is the path of a tokenizer file, by default ``VOCABULARY`` in ``$TOKENIZER_DIR``.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        stored = file.read()
    counted = prefix_tokens(spark.read.parquet(table_path(folder, "documents")), stored)
    tokens = F.element_at("prefix_tokens", -1).cast("long")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens"), (tokens > MOST_TOKENS).alias("over_limit"))
