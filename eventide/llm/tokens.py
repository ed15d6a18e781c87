"""Token ids of whole texts, fast enough for a corpus.

White space always ends a token, and a corpus repeats its words, so the ids of each word are
looked up in a bounded cache and only new words reach the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from string import punctuation
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: About 90 MB a worker. Words beyond it are tokenized again, which takes most of the time once a corpus has more words in use.
CACHED_WORDS = 400_000
BYTES_AT_ONCE = 1 << 22
LONGEST_CACHED = 64
#: An encoding takes about a kilobyte until its ids are copied.
WORDS_AT_ONCE = 4096
#: Words of letters that are tokenized as one text.
LETTERS_AT_ONCE = 1024
#: Ends the last token of each run of letters in the vocabularies of tokenizers that mark it.
WORD_END = "</w>"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases, drops white space and never joins words across it.

    Such a tokenizer also parts a word from the punctuation after it, so only the word is tokenized.
    New words that are all letters are tokenized many at a time, if the vocabulary marks the end of a word.
    Special tokens are found in a text as the tokenizer itself finds them, exactly as they are written. The cache has two generations: when the younger is
    full it replaces the older, and words still in use move over.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # lower-cased words hold none, even if they look like it
        self.with_special = Tokenizer.from_file(path)
        self.special = [token.content for token in self.with_special.get_added_tokens_decoder().values()]
        self.young: dict[str, bytes] = {"": b""}
        self.old: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        ending = [token for token in vocabulary if token.endswith(WORD_END)]
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[vocabulary[token] for token in ending]] = True
        #: whether any byte can end a word, so that no word goes without an end
        self.marks_ends = sum(len(token) == len(WORD_END) + 1 for token in ending) == 256

    def _learn(self, words: set[str]) -> None:
        young, old, parts, unknown = self.young, self.old, [], set()
        for word in words:
            if (ids := old.get(word)) is not None:
                young[word] = ids
                continue
            core = word if word.isalpha() else word.rstrip(punctuation)
            if core and len(core) < len(word) and core[-1].isalpha():
                parts.append((word, core, word[len(core):]))
            else:
                unknown.add(word)
        for part in {part for _, *both in parts for part in both} - young.keys():
            if (ids := old.get(part)) is not None:
                young[part] = ids
            else:
                unknown.add(part)
        others = self._learn_letters([word for word in unknown if word.isalpha()]) + [word for word in unknown if not word.isalpha()]
        for i in range(0, len(others), WORDS_AT_ONCE):
            part = others[i:i + WORDS_AT_ONCE]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                young[word] = pack(f"<{len(found)}I", *found.ids)
        for word, core, end in parts:
            young[word] = young[core] + young[end]

    def _learn_letters(self, words: list[str]) -> list[str]:
        """Tokenize words of letters together, and return those that have to be tokenized one by one."""
        if not self.marks_ends:
            return words
        left = []
        for i in range(0, len(words), LETTERS_AT_ONCE):
            part = words[i:i + LETTERS_AT_ONCE]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) != len(part):  # normalizing parts some letters into a letter and a mark
                left += part
                continue
            found, start = ids.tobytes(), 0
            for word, end in zip(part, ends.tolist()):
                self.young[word] = found[start:end]
                start = end
        return left

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.young) > CACHED_WORDS:
            self.old, self.young = self.young, {"": b""}
        new = set(words) - self.young.keys()
        self._learn(new)
        ids = list(map(self.young.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_CACHED:
                del self.young[word]
        return ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null text.

        Arrow parts the texts into words and numbers the distinct ones, so each is looked up once in a group of texts.
        """
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BYTES_AT_ONCE)))
            group = pc.replace_substring(pc.fill_null(texts[start:stop], ""), "\n", " ")
            words = pc.split_pattern(group, " ")
            numbered = words.flatten().dictionary_encode()
            # the tokenizer lower-cases letter by letter, Python has another small sigma at the end of words
            ids = self._ids([w.replace("\u03a3", "\u03c3").lower() for w in numbered.dictionary.to_numpy(zero_copy_only=False).tolist()])
            for token in self.special:
                for i in np.flatnonzero(pc.match_substring(numbered.dictionary, token).to_numpy(zero_copy_only=False)).tolist():
                    ids[i] = np.array(self.with_special.encode(numbered.dictionary[i].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
            flat, length = np.frombuffer(b"".join(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            number = numbered.indices.to_numpy()
            wanted = length[number]
            after = np.concatenate(([0], np.cumsum(wanted)))
            found = flat[np.repeat((np.cumsum(length) - length)[number] - after[:-1], wanted) + np.arange(after[-1])]
            bounds = after[np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy())))]
            yield from (found[a:b] for a, b in zip(bounds, bounds[1:]))
            start = stop


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, so that tasks go on with the words of earlier ones."""
    return WordEncoder(path)
