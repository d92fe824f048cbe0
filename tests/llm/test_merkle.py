import random
from hashlib import sha256

import pytest

from gradewise.llm.merkle import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, received string"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row: dict, text: str | None) -> str:
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root of a list of nodes, and for each node its siblings level by level."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for member in spans[i]:
                    paths[member].append(([nodes[x] for x in run if x < i], [nodes[x] for x in run if x > i]))
        nodes, spans = [digest(*(nodes[i] for i in run)) for run in runs], [[m for i in run for m in spans[i]] for run in runs]
    return nodes[0], paths


def expected(rows: list[dict]) -> list[tuple]:
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        own = [r for r in rows if r["lang"] == lang]
        own.sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        trees.append((own, *tree([leaf(r, r["text"]) for r in own])))
    root, tops = tree([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, paths), top in zip(trees, tops):
        for row, path in zip(own, paths):
            path, folded = path + top, leaf(row, row["received"])
            for before, after in path:
                folded = digest(*before, folded, *after)
            proof = digest(*(x for before, after in path for x in before + after))
            out.append((row["doc_id"], leaf(row, row["text"]), subroot, root, proof, folded, folded == root))
    return out


def documents(n: int, langs: list[str | None], seed: int) -> list[dict]:
    """Made-up rows: nulls, an empty and a long text, repeated rows, and received texts that differ."""
    draw, rows = random.Random(seed), []
    for i in draw.sample(range(10 * n), n):
        text = draw.choice([None, "", "Añ b", f"Text {i}", "Long " * 20_000 if i % 97 == 0 else "x"])
        received = text.lower() if text and i % 3 == 0 else text
        rows.append(dict(doc_id=draw.choice([i, i, i, i, None]), text=text, lang=draw.choice(langs), source=None, n_chars=i, leaf="own", received=received))
    return rows + rows[:2]


@pytest.mark.parametrize("n, langs, levels", [(600, ["en", "en", "en", "é", "", None, "z"], 1), (70, ["en"], 5), (90, [f"l{i}" for i in range(80)], 1)])
def test_manifest_equals_plain_version(spark, n, langs, levels):
    rows = documents(n, langs, n)
    got = merkle_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS, {"text": "received"}, block_levels=levels)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected(rows)))


def test_single_leaf_and_empty_table(spark):
    one = spark.createDataFrame([dict(doc_id=2**60 + 1, text="a", lang=None, source="s", n_chars=1, leaf="", received="")], SCHEMA)
    row = merkle_manifest(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.doc_id == 2**60 + 1
    assert row.proof_sha256 == digest()
    assert merkle_manifest(one.limit(0)).count() == 0
