import hashlib
import random

from pyspark.sql import functions as F

from fitserve.llm import merkle

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, present_text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes, place):
    """Root of a list of nodes and the siblings of one of them, a level at a time."""
    siblings = []
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        run = runs[place // 3]
        siblings += run[:place % 3] + run[place % 3 + 1:]
        nodes, place = [digest(*run) for run in runs], place // 3
    return nodes[0], siblings


def expected(rows):
    """What the manifest holds, found with one whole tree for each row."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5]))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [climb([leaf(r[:5]) for r in groups[name]], 0)[0] for name in names]
    out = []
    for at, name in enumerate(names):
        leaves = [leaf(r[:5]) for r in groups[name]]
        for place, row in enumerate(groups[name]):
            root, upper = climb(subroots, at)
            altered = leaves[:place] + [leaf([*row[:4], row[5]])] + leaves[place + 1:]
            folded = climb(subroots[:at] + [climb(altered, 0)[0]] + subroots[at + 1:], 0)[0]
            out.append((row[0], leaves[place], subroots[at], root,
                        digest(*climb(leaves, place)[1], *upper), folded, folded == root))
    return out


def invented_rows():
    rng = random.Random(4)
    sources = [None, "", "web", "Zoo", "é", "\U0001F600", "\uffff"]
    rows = []
    for doc_id in range(150):
        text = rng.choice([None, "", "a\nb", "one\ntwo\n", "x" * 3000, "é中"])
        present = text if text is None or rng.random() < .5 else text.replace("\n", "")
        source = "web" if rng.random() < .4 else rng.choice(sources)
        rows.append((doc_id * 7 % 150, source, rng.choice(["en", None]), rng.choice([None, 5]),
                     text, present))
    return rows + rows[:3] + [(None, "web", None, None, None, None)]


def test_manifest_equals_whole_trees(spark):
    rows = invented_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = sorted(map(str, expected(rows)))
    assert sorted(str(tuple(r)) for r in merkle.verify_documents(table).collect()) == want


def test_a_proof_leads_from_its_leaf_to_the_root(spark):
    table = spark.createDataFrame(invented_rows(), SCHEMA)
    own = merkle.row_digest(*COLUMNS)
    proven = merkle.verify(table, "source", "doc_id", own, own).collect()
    for row in proven:
        assert row.verified
        assert merkle.folded(bytes.fromhex(row.leaf), row.steps, row.siblings).hex() == row.root
    # With blocks of three leaves the large source spans several levels of blocks.
    small_blocks = merkle.verify(table, "source", "doc_id", own, own, block_levels=1)
    assert sorted(map(str, small_blocks.collect())) == sorted(map(str, proven))


def test_versions_share_all_nodes_but_the_copied_ancestors():
    leaves = [bytes([i]) * 32 for i in range(20)]
    tree = merkle.build(leaves, merkle.height(20))
    version = merkle.replaced(tree, merkle.height(20), 7, b"x" * 32)
    assert version.digest == merkle.build(leaves[:7] + [b"x" * 32] + leaves[8:], 3).digest

    def nodes(node):
        return {id(node)}.union(*map(nodes, node.children))

    assert len(nodes(version) - nodes(tree)) == 4


def test_small_tables(spark):
    assert merkle.verify_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    row = (3, "web", "en", 1, "a", "a")
    [only] = merkle.verify_documents(spark.createDataFrame([row], SCHEMA)
                                     .withColumn("root", F.lit("clash"))).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root == leaf(row[:5])
    assert only.proof_sha256 == digest()
