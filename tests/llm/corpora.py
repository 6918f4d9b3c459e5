"""Synthetic test corpora and naive reference implementations of logic shared by operators."""

import re
import string

from pyspark.sql.functions import lit

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "sk ør val hei tt ny bj or en".split(),
    "south": "la mi ño ca de ue ri as en".split(),
    "east": "жи ка ро ст ва ни по ль en".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "ÄÖÜ İ ǅ 😀\x00",
    "a\x1cb c\vd\fe\rf",
    "?!",
]
# Output and intermediate column names used by operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id row score count label fingerprint spans item_ids matches host no a.b`c".split()
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng, num_words, language="north"):
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def with_clashing_columns(rows):
    return rows.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        }
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
