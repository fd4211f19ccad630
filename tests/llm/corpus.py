"""Synthetic documents and brute-force reference implementations for operator tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ho", "pe", "ri"],
    "bb": ["sch", "ung", "ver", "eit", "ück", "enz", "ach", "ölt"],
}
COLLIDING_COLUMNS = (
    "id key tag draw copies copy_no document locator origin verdict score rejected salt count "
    "n_tokens shard slot place range_no secrets kept a.b"
).split()


def generate_text(num_words: int, seed: int = 0, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def edit_words(text: str, positions: Iterable[int], replacement: str) -> str:
    words = text.split()
    for position in positions:
        words[position] = replacement
    return " ".join(words)


def documents(rows: Sequence[tuple]) -> pa.Table:
    """Build a documents table from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        {"lang": "aa", "source": "web", **dict(zip(DOCUMENTS.names, row))}
        for row in rows
    ]
    with_lengths = [
        {**row, "n_chars": len(row["text"]) if row["text"] else None} for row in records
    ]
    return pa.Table.from_pylist(with_lengths, DOCUMENTS)


def make_edge_case_documents() -> pa.Table:
    long_text = generate_text(60_000, seed=1)
    table = documents(
        [
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (4, "12 + 34"),
            (5, generate_text(80, 5)),
            (5, generate_text(80, 5)),
            (6, generate_text(80, 5), None, None),
            (7, long_text),
            (8, long_text + " more"),
            (-9, generate_text(60, 9, "bb"), "bb", "books"),
            (2**63 - 1, generate_text(60, 10, "bb") + " 🙂\x00", "bb", "books"),
            (None, generate_text(70, 11)),
            (None, None, None, None),
        ]
    )
    for name in COLLIDING_COLUMNS:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    return table


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
