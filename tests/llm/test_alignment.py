"""Alignment of two tokenizers against a plain walk over the tokens of whole texts, on texts made up for the test."""

import json
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimlens.llm import alignment, words

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ends(tokens):
    total, out = 0, []
    for i, raw in tokens:
        total += len(raw)
        out.append((total, i))
    return out


def aligned(text, first, second, first_bytes):
    """The groups of one text, each the ids of both."""
    if not text:
        return []
    a = ends((i, first_bytes[i]) for i in first.encode(" " + text, add_special_tokens=False).ids)
    names = [(i, second.id_to_piece(i)) for i in second.encode(text)]
    raw = [(i, bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode()) for i, n in names]
    if b"".join(r for _, r in raw) != (" " + text).encode():
        return []
    b, groups, begin = ends(raw), [], 0
    for end in sorted({e for e, _ in a} & {e for e, _ in b}):
        groups.append(([i for e, i in a if begin < e <= end], [i for e, i in b if begin < e <= end]))
        begin = end
    return groups


def expected(rows):
    first, second = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    first_bytes = {i: token for token, i in words.byte_level_tokens(BYTE_LEVEL).items()}
    groups = [(i, aligned(text, first, second, first_bytes)) for i, text in rows]
    counts = Counter((a[-1], b[-1]) for _, found in groups for a, b in found)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    out = []
    for i, found in groups:
        links = [counts[a[-1], b[-1]] for a, b in found]
        n_best = sum(counts[a[-1], b[-1]] == best[b[-1]] for a, b in found)
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        out.append((i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found), n_best, sum(links), text))
    return out


def texts():
    rng = random.Random(8)
    letters = ["a", "e", "n", "th", "é", "ß", "中", "1", "42", "-", "'s", ".", "\U0001f600", "Qu", "ing"]
    rows = [" ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n)) for n in (1, 3, 40, 40, 2000)]
    # Odd texts: nothing, white space of all kinds, special strings, and the sign that stands for a space.
    return [*rows, rows[2], None, "", " ", "\n", "  two  spaces \t\r\n end ", "a b 　c   d", "x <|endoftext|> <s></s> <0x41>", "its sign ▁ is changed", "\x00 zero", "y" * 900]


def test_alignment_of_whole_texts(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, a int, groups string").repartition(3)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    found = alignment.align_tokens(docs, BYTE_LEVEL, PIECES)
    assert found.columns == columns
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)
    assert alignment.align_tokens(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0


def test_each_distinct_word_is_aligned_once():
    aligner = alignment.WordAligner(BYTE_LEVEL, PIECES)
    together, _ = aligner.read([t or "" for t in texts()], True)
    known = len(aligner.seen)
    apart = [n for t in texts() for n in aligner.read([t or ""], True)[0].tolist()]
    assert apart == together.tolist() and len(aligner.seen) == known == len(aligner.groups) == len(aligner.sizes)


def test_each_pair_shares_its_last_bytes(spark):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    first = {i: token for token, i in words.byte_level_tokens(BYTE_LEVEL).items()}
    second = words.piece_coder(PIECES).tokens
    pairs = alignment.pair_counts(docs, BYTE_LEVEL, PIECES).collect()
    assert pairs and len({(r["a"], r["b"]) for r in pairs}) == len(pairs)
    assert all(first[r["a"]].endswith(second[r["b"]]) or second[r["b"]].endswith(first[r["a"]]) for r in pairs)


def test_special_tokens_are_not_in_the_byte_vocabulary():
    with open(BYTE_LEVEL, encoding="utf-8") as file:
        special = [token["id"] for token in json.load(file)["added_tokens"]]
    assert special and not set(special) & set(words.byte_level_tokens(BYTE_LEVEL).values())
