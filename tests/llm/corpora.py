"""Builders for small test corpora. All texts are synthetic."""

import random
import string

from pyspark.sql.functions import create_map, lit

from ampcast.runtime.session import create_small_dataframe

SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bin block copies count data digest id kept line lines rank row score size start toxic words"
).split()


def make_vocabulary(rng, size=3000):
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(size)
    ]


class TextGenerator:
    """Generate random text and apply word- or character-level edits."""

    def __init__(self, seed):
        self.rng = random.Random(seed)
        self.words = make_vocabulary(self.rng)

    def __call__(self, num_words):
        return " ".join(self.rng.choices(self.words, k=num_words))

    def reworded(self, text, num_edits):
        words = text.split(" ")
        for index in self.rng.sample(range(len(words)), num_edits):
            words[index] = self(1)
        return " ".join(words)

    def mistyped(self, text, num_edits):
        for _ in range(num_edits):
            index = self.rng.randrange(len(text))
            letter = self.rng.choice("xyzq")
            replacement = self.rng.choice(["", letter, text[index] + letter])
            text = text[:index] + replacement + text[index + 1 :]
        return text


def documents(spark, texts, num_partitions=3):
    """Build documents from a sequence of texts (IDs from 0) or an ID-to-text dictionary."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_documents(
        spark, [(doc_id, text, "web") for doc_id, text in id_text_pairs], num_partitions
    )


def make_documents(spark, rows, num_partitions=3):
    """Build documents from (doc_id, text, source), plus extra columns operators must tolerate."""
    df = create_small_dataframe(spark, rows, SCHEMA).repartition(
        num_partitions, "doc_id"
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return df.withColumns({**extra_columns, "tags": create_map(lit("key"), lit(1))})


def make_documents_with_edge_cases(spark, texts):
    """Return a DataFrame of ``texts`` plus edge-case rows, and the expected text for each ID."""
    texts = {
        **dict(enumerate(texts)),
        -1: None,
        -2: "",
        -3: " \t\n",
        -4: "ünï 😀\0",
        2**62: "b",
    }
    rows = [
        (doc_id, text, "web" if doc_id % 2 else None) for doc_id, text in texts.items()
    ]
    rows += [
        rows[0],
        rows[0],
        (2**62, "a", "web"),
        (2**62, None, None),
        (None, rows[1][1], "web"),
    ]
    return make_documents(spark, rows), texts


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {node: min(group) for node, group in groups.items()}


def expected_similarity_classes(nodes, edges):
    """Return the expected similarity join result per node: (degree, component ID, kept flag)."""
    component_ids = components(nodes, edges)
    degrees = dict.fromkeys(nodes, 0)
    for edge in edges:
        for node in edge:
            degrees[node] += 1
    return {
        node: (degrees[node], component_ids[node], component_ids[node] == node)
        for node in nodes
    }
