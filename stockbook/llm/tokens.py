"""Token ids of whole texts, by a tokenizer file whose tokens never span a blank."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from tokenizers import Tokenizer, normalizers, pre_tokenizers

# Words remembered since the last clearing, and as many from before it.
CACHED_WORDS = 200_000
# Bytes of text encoded together, and new words handed to the tokenizer as one text.
GROUPED_BYTES, JOINED_WORDS = 1 << 22, 1000
BETWEEN = "0"
# Latin and Cyrillic letters that stay single letters in lower case and in every normal form used here.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſЀ-ҁ"
PLAIN = re.compile(f"[{LETTERS}]+")
# Punctuation after a letter or digit, at a word's end.  Without quotes and
# brackets: those may belong to a contraction or a special token.
ENDING = rf"([0-9{LETTERS}])([!#-&*-/:;=?@\\^`~]+)([ \n]|$)"
# Steps of a tokenizer that do no more to a word of such letters than put it in lower case.
NORMAL_STEPS, SPLIT_STEPS = ["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]
WHOLE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shared_tokenizer(sc: SparkContext, path: str) -> Broadcast:
    """The tokenizer's file, sent to the executors, which needn't have it."""
    with open(path, encoding="utf-8") as f:
        return sc.broadcast(f.read())


def for_plain_words(tokenizer: Tokenizer) -> Tokenizer:
    """An equal tokenizer for words of ``LETTERS`` between blanks, without searching them for places to split."""
    steps = json.loads(tokenizer.to_str())
    normal = (steps["normalizer"] or {}).get("normalizers", [])
    split = (steps["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [s["type"] for s in normal] != NORMAL_STEPS or normal[1]["pattern"] != {"Regex": r"\s+"}:
        return tokenizer
    if [s["type"] for s in split] != SPLIT_STEPS or split[0]["pattern"] != {"Regex": WHOLE_WORDS}:
        return tokenizer
    plain = Tokenizer(tokenizer.model)
    plain.normalizer = normalizers.Lowercase()
    to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), to_bytes])
    return plain


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    The tokenizer drops white space and begins anew after it, as it does at
    punctuation that ends a word, so a text's ids are those of its words
    and marks, one after another.  New words are encoded many at a time with
    a digit between them, whose id shows where each word's ids end; words
    that hold this digit themselves are encoded singly.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.plain = for_plain_words(self.tokenizer)
        self.between = self.ids(self.tokenizer, [BETWEEN])[0]
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    @staticmethod
    def ids(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Make all of ``words`` known; words that didn't occur for long are forgotten."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.before, self.known, new = self.known, {}, words
        self.known.update((w, self.before[w]) for w in new if w in self.before)
        new = [w for w in new if w not in self.before]
        single = [w for w in new if BETWEEN in w]
        self.known.update(zip(single, (found.tobytes() for found in self.ids(self.tokenizer, single))))
        self.learn_joined(self.plain, [w for w in new if PLAIN.fullmatch(w)])
        self.learn_joined(self.tokenizer, [w for w in new if w not in self.known])

    def learn_joined(self, tokenizer: Tokenizer, words: list[str]) -> None:
        for k in range(0, len(words), JOINED_WORDS):
            part = words[k : k + JOINED_WORDS]
            found = self.ids(tokenizer, [f" {BETWEEN} ".join(part)])[0]
            ends = np.append(np.flatnonzero(found == self.between), len(found)).tolist()
            held, start = found.tobytes(), 0
            for word, end in zip(part, ends, strict=True):
                self.known[word] = held[4 * start : 4 * end]
                start = end + 1

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null texts have none."""
        column = pc.fill_null(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string()), "")
        group = np.cumsum(pc.binary_length(column).to_numpy()) // GROUPED_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(column)]
        for low, high in pairwise(cuts):
            yield from self.encoded(column.slice(low, high - low))

    def encoded(self, texts: pa.LargeStringArray) -> Iterator[bytes]:
        apart = pc.replace_substring_regex(texts, ENDING, r"\1 \2\3")
        split = pc.split_pattern(pc.replace_substring(apart, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(distinct)
        ids = [*map(self.known.__getitem__, distinct)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        places = words.indices.to_numpy()
        own = lengths[places]
        ends = np.append(0, np.cumsum(own))
        # Every word's ids are copied from where they stand in the distinct words' ids.
        source = np.repeat((np.cumsum(lengths) - lengths)[places] - ends[:-1], own) + np.arange(ends[-1])
        found = np.frombuffer(b"".join(ids), "<u4")[source]
        for low, high in pairwise(ends[split.offsets.to_numpy()].tolist()):
            yield found[low:high].tobytes()


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The Python worker's encoder; its words are still known in the worker's next task."""
    return WordEncoder(tokenizer)
