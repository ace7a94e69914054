"""Small test corpora and reference implementations. All texts are synthetic."""

import random
import re
import string

from tillhouse.sources.lookups import literal_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "root",
    "group",
    "size",
    "count",
    "place",
    "lost",
    "spans",
    "score",
    "n_removed",
    "item",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    "ÉTÉ\u00a0été 😀\x00",
    "a b c d",
    "A\tB\nC  D",
    "\n\n",
]


def words(text):
    return WORD.findall(text or "")


def lower(text):
    return (text or "").translate(_LOWER)


class TextGenerator(random.Random):
    """Seeded generator of synthetic text."""

    def __init__(self, seed, vocabulary=2000):
        super().__init__(seed)
        letters = "abcdefghilmnoprstué"
        self.vocabulary = [
            "".join(self.choices(letters, k=self.randint(2, 12)))
            for _ in range(vocabulary)
        ]

    def prose(self, n_words):
        return " ".join(self.choices(self.vocabulary, k=n_words))

    def edited(self, text, n_edits):
        tokens = text.split(" ")
        for index in self.sample(range(len(tokens)), n_edits):
            tokens[index] = self.choice(self.vocabulary)
        return " ".join(tokens)


def with_conflicting_columns(df):
    """Repartition the DataFrame and add columns whose names collide with those the operators use."""
    return df.repartition(3).selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def create_docs_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0, plus the conflicting columns."""
    return with_conflicting_columns(
        literal_table(spark, enumerate(texts), "doc_id long, text string")
    )


def with_duplicate_and_null_ids(df, id_col="doc_id"):
    """Return every row twice, plus a third copy with a null ID."""
    return df.union(df).union(df.withColumn(id_col, df[id_col] + None))


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
