"""Small exports. Every row, the damaged text included, is made up for the tests."""

from math import inf, nan


def make_stars_literal(*timestamps):
    return repr([{"created_at": timestamp} for timestamp in timestamps])


def make_files_literal(*entries):
    return repr([{"name": name, "size": size} for name, size in entries])


TWO_REPOS = "['acme/alpha', 'acme/delta']"
SHARED_MERGE = (
    "c2",
    "2021-12-01 00:00:01",
    "ann",
    9,
    "a\nb",
    "['p1', 'p2']",
    TWO_REPOS,
)

GOLDEN = {
    "train_repos": [
        ("r1", "acme", "alpha", True),
        ("r2", "acme", "beta", False),
        ("r3", "bob", "gamma", False),
    ],
    "test_repos": [("r4", "acme", "delta"), ("r5", "cara", "eps")],
    "submission_template": [("r5", 0.5), ("r4", 0.5)],
    "repo_meta": [
        (
            "r1",
            make_stars_literal(
                "2021-12-01T00:00:00Z", "2021-12-01T00:00:01Z", "2022-02-01T00:00:00Z"
            ),
            make_files_literal(
                ("README.md", 100),
                ("Dockerfile", 20),
                (".github/ISSUE_TEMPLATE/a.md", 5),
                (".github/ISSUE_TEMPLATE/b.md", 5),
            ),
        ),
        (
            "r2",
            make_stars_literal("2020-01-01T00:00:00Z"),
            make_files_literal(("readme.md", 7), ("a,b/Dockerfile", 3)),
        ),
        ("r3", "[]", "[]"),
        (
            "r4",
            make_stars_literal("2020-01-01T00:00:00Z", "2020-01-02T00:00:00Z"),
            make_files_literal(("README.md", 100), ("README.md", 9)),
        ),
        ("r5", "[]", make_files_literal(("it's.txt", 1))),
    ],
    "commits": [
        ("c1", "2021-12-01 00:00:00", "ann", 0, "fix", "['p1']", "['acme/alpha']"),
        SHARED_MERGE,
        ("c3", "2021-06-01 00:00:00", None, -5, None, "[]", "['acme/alpha']"),
        (
            "c4",
            "2021-06-02 00:00:00",
            "bo",
            0,
            "日本語",
            "['p1']",
            "['acme/alpha', 'ghost/x']",
        ),
        ("c5", None, "cy", 0, "skip", "['p1']", "['bob/gamma']"),
        ("c6", "1969-12-31 00:00:00", "cy", 1, None, "[]", "['acme/beta']"),
    ],
    "issues": [
        (1, "r1", "open", "2021-12-31T00:00:00Z", "abc"),
        (2, "r1", "closed", "2021-12-01T00:00:00Z", None),
        (3, "r2", "closed", None, "hello"),
        (4, "r4", None, "2021-12-01T09:00:00+09:00", "xy"),
    ],
    "pulls": [(1, "r1", "open"), (2, "r1", "closed"), (3, "r4", "closed")],
}

# Expected feature values for r1 to r5, calculated by hand.
GOLDEN_FEATURES = {
    "readme_size": (100, 0, 0, 100, 0),
    "file_size": (130, 10, 0, 109, 1),
    "readme_size_cnt": (2, 3, 3, 2, 3),
    "n_commits": (4, 1, 0, 1, 0),
    "last_commit_date": (1638316801, 0, 0, 1638316801, 0),
    "n_commit_members": (3, 1, 0, 1, 0),
    "first_author_ratio": (0.5, 1, 0, 1, 0),
    "first_or_second_author_ratio": (0.75, 1, 0, 1, 0),
    "len_commit_messages": (9, 0, 0, 3, 0),
    "n_recent_commits": (1, 0, 0, 1, 0),
    "n_max_repocnt": (2, 1, 0, 2, 0),
    "author_timezonedelta": (4, 1, 0, 9, 0),
    "n_merge": (1, 0, 0, 1, 0),
    "n_issues": (2, 1, 0, 1, 0),
    "n_open_issues": (1, 0, 0, 0, 0),
    "latest_closed_issue": (1638316800, 0, 0, 1638316800, 0),
    "issue_open_ratio": (0.5, 0, 0, 0, 0),
    "issue_message_len": (3, 5, 0, 2, 0),
    "ave_issue_body_len": (1.5, 5, 0, 2, 0),
    "n_pulls": (2, 0, 0, 1, 0),
    "n_open_pulls": (1, 0, 0, 0, 0),
    "pull_open_ratio": (1 / 2.01, 0, 0, 0, 0),
    "n_stars": (2, 0, 0, 1, 0),
    "n_recent_stars": (2, 0, 0, 0, 0),
    "n_files": (7, 4, 0, 3, 1),
    "star_file_ratio": (3.5, inf, nan, 3, inf),
    "file_par_commit": (1.75, 4, nan, 3, inf),
    "star_par_commit": (0.5, 0, nan, 1, nan),
    "author_timezonedelta_ave": (1, 1, nan, 9, nan),
    "owner_cnt": (3, 3, 1, 3, 1),
    "has_dockerfile": (True, False, False, False, False),
    "has_issue_template": (2, 0, 0, 0, 0),
}

SPECIAL_CHARS_TEXT = ' "a", \\ \r\nb\n\r#🙂 \\'
NONCANONICAL_LIST_LITERAL = r"""["a/b/c",'\x2fnull']"""

# Nulls, duplicates, near matches, name collisions, an id in both splits, malformed values,
# and a cycle in the commit graph.
_EDGE_CASE_ROWS = {
    "train_repos": [
        ("007", None, "x", True),
        ("1e3", "acme", None, False),
        ("twin", "acme", "alpha", True),
        ("both", "a/b", "c", True),
        ("", "", "null", False),
        ("Ünï", "Acme", " alpha", False),
    ],
    "test_repos": [("both", "a/b", "c"), ("slash", "a", "b/c"), ("7", None, None)],
    "submission_template": [("both", 0.1), ("stranger", 0.9), ("r1", 0.2)],
    "repo_meta": [
        ("007", None, None),
        ("1e3", "", "list(range(3))"),
        (
            "twin",
            "[{'created_at': '2021-12-",
            "[{'name': 'Dockerfile', 'size': 1}, {'na",
        ),
        (
            "both",
            make_stars_literal(
                None, "soon", "2021-11-30T23:30:00-01:00", "2021-12-01 08:00:00.5+09:00"
            ),
            make_files_literal(
                ("README.md", None),
                ("README.md", 4),
                ("\xa0\U000e0001'\"None,]", 1 << 40),
            ),
        ),
        (
            "",
            "[ {}, {'hidden': True} ]",
            '[{"size": 100, "name": "README.md", "link": False},]',
        ),
        ("slash", "[{'created_at': 5}]", "[{'name': 'a', 'size': '1'}]"),
        (
            "unlisted",
            make_stars_literal("2021-12-24T10:00:00"),
            make_files_literal(("README.md", 100)),
        ),
    ],
    "commits": [
        SHARED_MERGE,
        ("c2", "2020-02-29 23:59:59", "Ann", None, "", "['c1']", "['a/b/c', 'a/b/c']"),
        (
            "c7",
            "2037-01-01 00:00:00",
            "",
            60,
            SPECIAL_CHARS_TEXT,
            "['c2', 'c1']",
            NONCANONICAL_LIST_LITERAL,
        ),
        (
            "c8",
            "2021-02-30 00:00:00",
            "bo",
            0,
            "null",
            "['c9']",
            "['bob/gamma', 'cara/eps']",
        ),
        (
            "c9",
            "2021-10-01 00:00:00",
            None,
            0,
            " ",
            "['c8']",
            "['acme/beta', \"it's/x\"]",
        ),
        ("ca", "2021-12-31 23:00:00", "bo", 0, "m", "['c8']", "['acme/alp"),
        (
            "cb",
            "2021-12-31 12:00:00",
            "bo",
            0,
            "m",
            "['c1', 'c",
            "['Acme/ alpha', 'ghost/x']",
        ),
        ("cc", "", None, None, None, None, None),
        ("cd", "2021-04-01T00:00:00", "bo", 0, "m", "['cd']", "[]"),
    ],
    "issues": [
        GOLDEN["issues"][0],
        (1, "r1", "closed", "2021-12-30 10:00:00.123456", SPECIAL_CHARS_TEXT),
        (5, None, "open", None, ""),
        (6, "both", "Open", "1960-01-01T00:00:00Z", "x"),
        (7, "both", "open ", "yesterday", None),
        (8, "unlisted", "closed", "", "null"),
    ],
    "pulls": [
        (1, "r1", "open"),
        (4, None, "open"),
        (5, "both", None),
        (6, "pulls only", "OPEN"),
    ],
}
EDGE_CASE_TABLES = {
    table: [*rows, *_EDGE_CASE_ROWS[table]] for table, rows in GOLDEN.items()
}
