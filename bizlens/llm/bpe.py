"""Encode and decode texts with a public word-level byte-pair vocabulary, sharing work between words.

The distinct words of a batch are walked in sorted order, which is a depth-first
walk of their trie.  Each prefix remembers the last token of its encoding; a
longer word needs only the tokens that may follow it, so a prefix shared by many
words is encoded once.  The full encoding is read off backwards.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from bizlens.llm.words import text_chunks

END = "</w>"
NEVER = float("inf")
CHUNK_BYTES = 4_000_000
#: A white-space character, so none is left in a normalised text, that Arrow does not split at.
MARK = "\x85"
WIDE_SPACES = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: itself, or the next one from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens, merge ranks and split pattern of a ``tokenizers`` JSON file with word-end tokens."""

    WORDS_KEPT = 250_000

    def __init__(self, text: str):
        spec = json.loads(text)
        self.ids = spec["model"]["vocab"]
        pairs = [tuple(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        self.rank = {pair: i for i, pair in reversed([*enumerate(pairs)])}
        self.parts = {}
        for pair in pairs:
            self.parts.setdefault(pair[0] + pair[1], pair)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.letters = dict(enumerate(byte_letters()))
        self.id_texts = {t: str(i) for t, i in self.ids.items()}
        self.longest = max(len(t.removesuffix(END)) for t in self.ids)
        # Tokens that their own merges lead to: single letters and merged pairs.
        self.whole = {t for t in self.ids if t in self.parts or len(t.removesuffix(END)) == 1}
        self.edges: dict = {}
        self.follows: dict = {}
        self.marks = {MARK + t: (str(i), t, 1) for t, i in self.special.items()}
        self.known: dict[str, tuple[str, str, int]] = {"": ("", "", 0)} | self.marks

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Pieces that stand at one side of ``token`` while it is merged, each with the rank that ends it."""
        found = self.edges.get((token, side))
        if found is None:
            found, piece, until = [], token, NEVER
            while True:
                found.append((piece, until))
                if piece not in self.parts:
                    break
                until = self.rank[self.parts[piece]]
                piece = self.parts[piece][side]
            self.edges[token, side] = found
        return found

    def may_follow(self, left: str, right: str) -> bool:
        """Whether no merge would ever join the two tokens across their border.

        A pair across the border is merged if its rank comes up while both pieces exist; of equal ranks, the
        leftmost goes first.
        """
        if len(self.follows) > self.WORDS_KEPT:
            self.follows.clear()
        joined = any(self.rank.get((a, b), NEVER) < a_until and self.rank[a, b] <= b_until
                     for a, a_until in self.edge(left, 1) for b, b_until in self.edge(right, 0))
        self.follows[left, right] = not joined
        return not joined

    def last_token(self, word: str, end: int, lasts: list[str], suffix: str) -> str:
        """The last token of the encoding of ``word[:end]`` (with ``suffix``), given those of all shorter prefixes."""
        whole, follows = self.whole, self.follows
        for start in range(end - 1, max(0, end - self.longest) - 1, -1):
            token = word[start:end] + suffix
            if token in whole:
                if not start:
                    return token
                fits = follows.get((lasts[start], token))
                if fits or fits is None and self.may_follow(lasts[start], token):
                    return token
        raise ValueError(f"no token ends {word[:end]!r}")

    def encode_words(self, words) -> dict[str, list[str]]:
        """The tokens of distinct words, found in one walk of their trie."""
        spelled = sorted((w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.letters), w) for w in words)
        before, lasts, found = "", [""], {}
        for word, plain in spelled:
            shared = min(len(before), len(word) - 1)
            while not word.startswith(before[:shared]):
                shared -= 1
            del lasts[shared + 1:]
            for end in range(len(lasts), len(word)):
                lasts.append(self.last_token(word, end, lasts, ""))
            before = word[:len(word) - 1]
            tokens = [self.last_token(word, len(word), lasts, END)]
            at = len(word) - len(tokens[0]) + len(END)
            while at:
                tokens.append(lasts[at])
                at -= len(tokens[-1])
            found[plain] = tokens[::-1]
        return found

    def learn(self, strings: list[str]) -> list[tuple[str, str, int]]:
        """Ids, tokens and their number for distinct strings without white space, such as words with their commas."""
        if len(self.known) > self.WORDS_KEPT:
            self.known = {"": ("", "", 0)} | self.marks
        split = {s: self.pattern.findall(s) for s in strings if s not in self.known}
        tokens = self.encode_words(set().union(*split.values()))
        for string, words in split.items():
            found = [t for w in words for t in tokens[w]]
            self.known[string] = (" ".join([self.id_texts[t] for t in found]), " ".join(found), len(found))
        return [self.known[s] for s in strings]

    def normalise(self, text: str) -> str:
        """The text as the vocabulary sees it, with plain spaces; special tokens stand apart behind a mark."""
        pieces = self.at_special.split(text) if self.at_special and "<|" in text else [text]
        found = []
        for i, piece in enumerate(pieces):
            if i % 2:
                found.append(MARK + piece)
            else:
                # Each letter is lowered by itself: a capital sigma at the end of a word is no exception.
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                found.append(WIDE_SPACES.sub(" ", piece))
        return " ".join(found).strip(" \t\n\v\f\r")


def _encode(shipped):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shipped.value)  # one per task: its words are freed with it
        for batch in batches:
            for start, stop in text_chunks(batch.column(1), CHUNK_BYTES):
                part = batch.slice(start, stop - start)
                texts = pa.array([vocabulary.normalise(t.as_py() or "") for t in part.column(1)], pa.string())
                split = pc.ascii_split_whitespace(texts)
                strings = split.flatten().dictionary_encode()
                known = vocabulary.learn(strings.dictionary.to_pylist())

                def joined(column, kind):
                    values = pa.array([k[column] for k in known], kind).take(strings.indices)
                    return pa.ListArray.from_arrays(split.offsets, values)

                counts = pc.list_parent_indices(split), joined(2, pa.int64()).values
                totals = np.bincount(counts[0].to_numpy(), counts[1].to_numpy(), len(part)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(totals), *[pc.binary_join(joined(i, pa.string()), " ") for i in (0, 1)]],
                    ["doc_id", "n_tokens", "ids", "decoded"])
    return encode


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for every row of ``docs(doc_id, text)``.

    ``ids`` are decimal token ids joined by one space; ``decoded`` is the text that the ids stand for, which for a
    vocabulary without a decoder is its tokens joined by one space.  Special tokens written in a text become their
    ids; none are added.  Null and empty texts have no tokens.  Repeated rows are repeated in the result, other
    columns are ignored, and an empty table gives an empty result.  The driver reads the file and ships it.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(_encode(shipped), "doc_id long, n_tokens long, ids string, decoded string")
