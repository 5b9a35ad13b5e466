"""Merge replay against the public library's own encoding."""

import base64

import pytest
import tiktoken

from listwash.llm import byte_pairs
from listwash.llm.jobs import tokenizer_path


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_ids_and_bytes_round_trip(docs, texts, name):
    with open(tokenizer_path(name), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(docs, tokenizer_path(name)), tokenizer_path(name)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))
        assert bytes(r.decoded) == text.encode()


def test_repeated_letters_merge_from_the_left():
    vocabulary = byte_pairs.Vocabulary(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    tokens = [vocabulary.bytes[a:b].tobytes() for a, b in zip(vocabulary.head, vocabulary.head[1:])]
    ranks = {t: i for i, t in enumerate(tokens)}

    def merged(word):
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, k = min((ranks.get(a + b, len(tokens)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(tokens):
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return [ranks[p] for p in parts]

    words = [b"a" * n for n in range(1, 40)] + [b"abab" * 9 + b"a", b"the", "éèé".encode(), bytes([255, 254])]
    ids, sizes = vocabulary.encode(words)
    assert ids.tolist() == [i for w in words for i in merged(w)] and sizes.tolist() == [len(merged(w)) for w in words]


def test_no_texts(spark, no_docs):
    assert byte_pairs.encode(no_docs, tokenizer_path("byte_bpe_multi_50k.tiktoken")).collect() == []
