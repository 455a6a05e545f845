"""Reference SQL (DuckDB dialect) for the jobs, used to test them.

Each ``<job>.sql`` file beside this module states what that job returns over
views named after the tables.  Iterative PageRank has no loop in SQL, so its
reference text unrolls the iterations; the constants below are built once
from one iteration template per variant.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

_VERTICES = """V AS (
  SELECT account_id AS id FROM accounts
  UNION SELECT follower_id FROM follows
  UNION SELECT followee_id FROM follows)"""


def exact_pagerank_sql(links_cte: str, vertex_cte: str, iterations: int, final: str) -> str:
    """Unrolled exact PageRank: ``r<i>`` holds the ranks after ``i`` steps."""
    parts = [vertex_cte, links_cte,
             "O AS (SELECT src AS id, CAST(count(*) AS DOUBLE) AS out FROM L GROUP BY src)",
             "S AS (SELECT V.id, coalesce(O.out, 0.0) AS out FROM V LEFT JOIN O USING (id))",
             "N AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM V)",
             "r0 AS (SELECT id, out, CAST(1.0 AS DOUBLE) AS rank FROM S)"]
    for i in range(1, iterations + 1):
        p = f"r{i - 1}"
        parts.append(
            f"r{i} AS (SELECT S.id, S.out, CAST(0.15 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(c.x, 0.0)"
            f" + CAST(0.85 AS DOUBLE) * d.m / N.n AS rank\n"
            f"  FROM S LEFT JOIN (SELECT L.dst AS id, sum(q.rank / q.out) AS x FROM L JOIN {p} q"
            f" ON L.src = q.id GROUP BY L.dst) c USING (id),\n"
            f"  (SELECT coalesce(sum(rank), 0.0) AS m FROM {p} WHERE out = 0) d, N)")
    return "WITH " + ",\n".join(parts) + "\n" + final.replace("{last}", f"r{iterations}")


def _deferred_steps(vertex_cte: str, links_cte: str, iterations: int, carry: float,
                    final: str) -> str:
    """Unrolled deferred PageRank: ``s<i>`` stored scores, ``c<i>`` carries."""
    parts = [vertex_cte, links_cte,
             "O AS (SELECT src AS id, sum(n) AS out FROM L GROUP BY src)",
             "S AS (SELECT V.id, coalesce(O.out, 0.0) AS out FROM V LEFT JOIN O USING (id))",
             "N AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM V)",
             "s0 AS (SELECT id, out, score FROM S JOIN V0 USING (id))",
             f"c0 AS (SELECT CAST({carry!r} AS DOUBLE) AS c)"]
    for i in range(1, iterations + 1):
        p, c = f"s{i - 1}", f"c{i - 1}"
        parts.append(
            f"s{i} AS (SELECT S.id, S.out, CAST(0.15 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(x.x, 0.0)"
            f" AS score\n  FROM S LEFT JOIN (SELECT L.dst AS id, sum(L.n * ((q.score + {c}.c) / q.out)) AS x"
            f" FROM L JOIN {p} q ON L.src = q.id, {c} GROUP BY L.dst) x USING (id))")
        parts.append(
            f"c{i} AS (SELECT t.u / CAST(100000.0 AS DOUBLE) * CAST(0.85 AS DOUBLE) / N.n AS c\n"
            f"  FROM (SELECT coalesce(sum(floor((q.score + {c}.c) * CAST(100000.0 AS DOUBLE))), 0.0)"
            f" AS u FROM {p} q, {c} WHERE q.out = 0) t, N)")
    return "WITH " + ",\n".join(parts) + "\n" + final.replace("{last}", f"s{iterations}")


_DISTINCT_LINKS = "L AS (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows)"

#: Exact PageRank of the follow graph after 10 iterations.
PAGERANK_EXACT_SQL = exact_pagerank_sql(_DISTINCT_LINKS, _VERTICES, 10,
                                  "SELECT id, rank FROM {last}")

#: Sum of the exact ranks after 10 iterations, over all vertices.
RANK_SUM_SQL = exact_pagerank_sql(_DISTINCT_LINKS, _VERTICES, 10,
                            "SELECT sum(rank) AS rank_sum, CAST(count(*) AS BIGINT) AS vertices FROM {last}")

#: Exact ranks of the 100 lowest vertex ids.
RANKS_FIRST_BY_ID_SQL = exact_pagerank_sql(_DISTINCT_LINKS, _VERTICES, 10,
                                     "SELECT id, rank FROM {last} ORDER BY id LIMIT 100")

#: The 100 highest exact ranks with handles.
PAGERANK_TOP_ACCOUNTS_SQL = exact_pagerank_sql(
    _DISTINCT_LINKS, _VERTICES, 10,
    "SELECT CAST(t.position AS INTEGER) AS position, t.id, a.handle, t.rank FROM\n"
    "(SELECT id, rank, row_number() OVER (ORDER BY rank DESC, id) AS position FROM {last}) t\n"
    "LEFT JOIN accounts a ON a.account_id = t.id WHERE t.position <= 100")

#: Deferred PageRank of the follow log, repeats counting, 10 iterations.
PAGERANK_DEFERRED_SQL = _deferred_steps(
    _VERTICES + ",\nV0 AS (SELECT id, CAST(1.0 AS DOUBLE) AS score FROM V)",
    "L AS (SELECT follower_id AS src, followee_id AS dst, CAST(count(*) AS DOUBLE) AS n FROM follows GROUP BY 1, 2)",
    10, 0.0, "SELECT id, score FROM {last}")

_CHAIN_POSITIONS = """P AS (SELECT account_id AS id, row_number() OVER (ORDER BY account_id) AS pos,
                   count(*) OVER () AS cnt FROM accounts)"""


def _chain_links(k: int) -> str:
    return (f"L AS (SELECT a.id AS src, b.id AS dst FROM P a JOIN P b ON b.pos = a.pos + 1"
            f" WHERE a.pos % {k} <> 0)")


#: Exact PageRank of the accounts' chain graph (k = 3, 3 iterations) with a
#: dummy sink 0 reported at 0.0: the 101 lowest ids.
PAGERANK_CHAIN_EXACT_JOB_SQL = exact_pagerank_sql(
    _chain_links(3), _CHAIN_POSITIONS + ",\nV AS (SELECT id FROM P)", 3,
    "SELECT id, rank FROM (SELECT id, rank FROM {last} UNION ALL SELECT 0, CAST(0.0 AS DOUBLE))"
    " ORDER BY id LIMIT 101")

#: Deferred PageRank of the chain graph (k = 2, 5 iterations) as text state.
PAGERANK_DEFERRED_JOB_SQL = _deferred_steps(
    _CHAIN_POSITIONS + ",\nV AS (SELECT id FROM P),\nV0 AS (SELECT id, CAST(1.0 AS DOUBLE) AS score FROM V)",
    "L AS (SELECT a.id AS src, b.id AS dst, CAST(1.0 AS DOUBLE) AS n FROM P a JOIN P b"
    " ON b.pos = a.pos + 1 WHERE a.pos % 2 <> 0)",
    5, 0.0,
    "SELECT CAST(q.id AS VARCHAR) AS id, q.score,\n"
    "  coalesce((SELECT list(CAST(L.dst AS VARCHAR)) FROM L WHERE L.src = q.id), CAST([] AS VARCHAR[])) AS links\n"
    "FROM {last} q")

#: Deferred PageRank resumed from the stored rank-state lines, 5 iterations.
PAGERANK_RESUME_JOB_SQL = _deferred_steps(
    "R AS (SELECT string_split(rtrim(line, ' '), ' ') AS f FROM rank_state_lines WHERE line <> ''),\n"
    "T AS (SELECT f[1] AS id, TRY_CAST(f[2] AS DOUBLE) AS score, f[3:] AS links FROM R"
    " WHERE len(f) >= 2 AND TRY_CAST(f[2] AS DOUBLE) IS NOT NULL),\n"
    "V AS (SELECT id FROM T),\nV0 AS (SELECT id, score FROM T)",
    "L AS (SELECT src, dst, CAST(count(*) AS DOUBLE) AS n FROM"
    " (SELECT id AS src, unnest(links) AS dst FROM T) GROUP BY 1, 2)",
    5, 0.0, "SELECT q.id, q.score, T.links FROM {last} q JOIN T USING (id)")

_GENERATED = {
    "pagerank_exact": PAGERANK_EXACT_SQL,
    "rank_sum": RANK_SUM_SQL,
    "ranks_first_by_id": RANKS_FIRST_BY_ID_SQL,
    "pagerank_top_accounts": PAGERANK_TOP_ACCOUNTS_SQL,
    "pagerank_deferred": PAGERANK_DEFERRED_SQL,
    "pagerank_chain_exact_job": PAGERANK_CHAIN_EXACT_JOB_SQL,
    "pagerank_deferred_job": PAGERANK_DEFERRED_JOB_SQL,
    "pagerank_resume_job": PAGERANK_RESUME_JOB_SQL,
}


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL, from the ``.sql`` files and the unrolled
    PageRank constants."""
    out = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    out.update(_GENERATED)
    return out
