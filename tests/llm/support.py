"""Synthetic corpora and helpers for the corpus operator tests."""

import random
import re

from pyspark.sql import functions as F

from scoresheet.llm.tables import SCHEMAS
from scoresheet.sources.tables import create_local_table

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id key doc block data role cell count size words shingles items item values gaps scores path "
    "features kept component_id digest score start n_tokens leaks flags length vector norm _salt"
).split()


def random_text(seed, num_words, vocabulary=5000):
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark, rows, schema="doc_id bigint, text string", partitions=3):
    """Create a repartitioned DataFrame with extra columns to expose column name collisions."""
    rows = create_local_table(spark, rows, SCHEMAS.get(schema, schema)).repartition(
        partitions
    )
    return rows.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def lowercase_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    """Lowercase the ASCII letters in ``text`` and return all matches of ``pattern``."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


# Edge cases such as nulls, whitespace, Unicode, special tokens and long inputs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Éé  ß   x  \n\n  y ",
    "nul\x00byte ▁marks▁▁ <s> </s> <unk> <0x41> <|endoftext|> a<|endoftext|>, b",
    "日本語のテキスト" * 40,
    "🙂 emoji🙂, it's they'LL.\nNext!? 12,345.6 �",
    " " * 300,
    "a" * 5000,
]
