"""Plain-SQL statements of what several jobs return, for DuckDB over the same tables.

Tests run these over small tables (registered as views under their table names)
and compare them with the Spark jobs.  They state results, not plans: each one
is the simplest single-machine formulation.  The building blocks below are
common table expressions shared by the statements in the plan modules.
"""

from __future__ import annotations


def _file_day(column: str, prefix: str) -> str:
    """SQL for the day written after a folder prefix, or NULL."""
    rest = f"split_part(split_part(substr({column}, {len(prefix) + 1}), '/', 1), '_', 1)"
    return (
        f"(CASE WHEN starts_with({column}, '{prefix}') AND regexp_full_match({rest}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({rest}, '%Y-%m-%d') AS DATE) END)"
    )


DENYLIST = "SELECT contract_account_id FROM contract_denylist WHERE contract_account_id IS NOT NULL"


def window_edges_cte(end: str, days: int, network: str = "mainnet", name: str = "edges") -> str:
    """CTEs ``<name>_tx``, ``<name>_act``, ``<name>_matched`` and ``<name>`` for one window."""
    tx_prefix = f"{network}/daily_data/transactions/"
    act_prefix = f"{network}/daily_data/action_receipt_actions/"
    start = f"(DATE '{end}' - INTERVAL {days - 1} DAY)::DATE"
    return f"""{name}_tx AS (
  SELECT DISTINCT signer_account_id, receiver_account_id, converted_into_receipt_id
  FROM signed_transactions
  WHERE {_file_day('blob_name', tx_prefix)} BETWEEN {start} AND DATE '{end}'),
{name}_act AS (
  SELECT DISTINCT receipt_id FROM action_receipt_actions
  WHERE receipt_id IS NOT NULL
    AND {_file_day('blob_name', act_prefix)} BETWEEN {start} AND DATE '{end}'),
{name}_matched AS (
  SELECT * FROM {name}_tx WHERE converted_into_receipt_id IN (SELECT receipt_id FROM {name}_act)),
{name} AS (
  SELECT signer_account_id AS actor, receiver_account_id AS item, CAST(count(*) AS BIGINT) AS interactions
  FROM {name}_matched
  WHERE signer_account_id IS NOT NULL AND receiver_account_id IS NOT NULL
  GROUP BY 1, 2)"""


def clean_cte(edges: str = "edges", name: str = "kept", edge_p: float | None = 0.99, item_p: float | None = 0.999,
              denylist: bool | str = True) -> str:
    """CTEs ``<name>_pop`` and ``<name>``: cleaning with thresholds from all of ``edges``."""
    conds = ["e.actor <> e.item"]
    if edge_p:
        conds.append(f"e.interactions <= (SELECT quantile_cont(interactions, {edge_p}) FROM {edges})")
    if item_p:
        conds.append(f"p.popularity <= (SELECT quantile_cont(popularity, {item_p}) FROM {name}_pop)")
    if isinstance(denylist, str):
        conds.append(f"e.item NOT IN ({denylist})")
    elif denylist:
        conds.append(f"e.item NOT IN ({DENYLIST})")
    where = "\n    AND ".join(conds)
    return f"""{name}_pop AS (SELECT item, CAST(count(*) AS BIGINT) AS popularity FROM {edges} GROUP BY item),
{name} AS (
  SELECT e.actor, e.item, e.interactions FROM {edges} e JOIN {name}_pop p USING (item)
  WHERE {where})"""


def cosine_select(kept: str = "kept", suffix: str = "", key: str = "actor", via: str = "item") -> str:
    """CTEs ``deg<suffix>``, ``kd<suffix>`` and ``scores<suffix>``: ``<key>_1, <key>_2, similarity``."""
    return f"""deg{suffix} AS (SELECT {key}, count(*) AS degree FROM {kept} GROUP BY {key}),
kd{suffix} AS (SELECT k.{key}, k.{via}, d.degree FROM {kept} k JOIN deg{suffix} d USING ({key})),
scores{suffix} AS (
  SELECT a.{key} AS {key}_1, b.{key} AS {key}_2,
         count(*) / (sqrt(a.degree) * sqrt(b.degree)) AS similarity
  FROM kd{suffix} a JOIN kd{suffix} b ON a.{via} = b.{via}
  GROUP BY a.{key}, b.{key}, a.degree, b.degree)"""


QUARTER = ("2022-12-31", 92)
DAILY = ("2022-12-12", 30)

STANDARD_SCORES_CTE = f"""{window_edges_cte(*QUARTER)},
{clean_cte()},
{cosine_select()}"""


# ---------------------------------------------------------------------------
# Statements, one per job, named for what the job returns.
# ---------------------------------------------------------------------------

TX_PREFIX = "mainnet/daily_data/transactions/"
ACT_PREFIX = "mainnet/daily_data/action_receipt_actions/"
TX_DAY = _file_day("blob_name", TX_PREFIX)
ACT_DAY = _file_day("blob_name", ACT_PREFIX)
Q_EDGES = window_edges_cte(*QUARTER)
D_EDGES = window_edges_cte(*DAILY)
CLEAN = clean_cte()


def _day_after_entity(col: str) -> str:
    rest = f"regexp_extract({col}, '^[^/]*/[^/]*/[^/]*/([^/_]*)', 1)"
    return f"(CASE WHEN regexp_full_match({rest}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({rest}, '%Y-%m-%d') AS DATE) END)"


DAILY_EDGES_INGEST_SQL = f"WITH {D_EDGES} SELECT actor, item, interactions FROM edges"
MATCHED_WINDOW_TRANSACTIONS_SQL = (
    f"WITH {D_EDGES} SELECT signer_account_id, receiver_account_id, converted_into_receipt_id FROM edges_matched"
)
TESTNET_DAILY_EDGES_SQL = f"WITH {window_edges_cte(*QUARTER, network='testnet')} SELECT actor, item, interactions FROM edges"
QUARTER_EDGES_SQL = f"WITH {Q_EDGES} SELECT actor, item, interactions FROM edges"

EDGES_BY_DAY_SQL = f"""WITH tx AS (
  SELECT DISTINCT {TX_DAY} AS day, signer_account_id AS s, receiver_account_id AS r, converted_into_receipt_id AS c
  FROM signed_transactions),
act AS (SELECT DISTINCT {ACT_DAY} AS day, receipt_id FROM action_receipt_actions WHERE receipt_id IS NOT NULL)
SELECT tx.day, s AS actor, r AS item, count(*) AS interactions FROM tx
WHERE tx.day BETWEEN DATE '2022-10-01' AND DATE '2022-12-31' AND s IS NOT NULL AND r IS NOT NULL
  AND EXISTS (SELECT 1 FROM act WHERE act.day = tx.day AND act.receipt_id = tx.c)
GROUP BY 1, 2, 3"""

UNMATCHED_RECEIPTS_REPORT_SQL = f"""WITH {D_EDGES},
t AS (SELECT DISTINCT {TX_DAY} AS file_day, signer_account_id, receiver_account_id, converted_into_receipt_id
      FROM signed_transactions WHERE {TX_DAY} BETWEEN DATE '2022-11-13' AND DATE '2022-12-12'),
m AS (SELECT file_day, coalesce(converted_into_receipt_id IN (SELECT receipt_id FROM edges_act), false) AS hit FROM t)
SELECT file_day, count(*) AS triples, count(*) FILTER (WHERE hit) AS matched, count(*) FILTER (WHERE NOT hit) AS unmatched
FROM m GROUP BY 1"""

SIMILARITY_FROM_EDGES_SQL = f"WITH {STANDARD_SCORES_CTE} SELECT actor_1, actor_2, similarity FROM scores"
CLEANED_EDGES_SQL = f"WITH {Q_EDGES}, {CLEAN} SELECT actor, item, interactions FROM kept"
ACTOR_NORMS_SQL = f"WITH {Q_EDGES}, {CLEAN} SELECT actor, count(*) AS degree, sqrt(count(*)) AS norm FROM kept GROUP BY actor"
ALLOWED_ITEMS_SQL = f"""WITH {Q_EDGES}, pop AS (SELECT item, count(*) AS popularity FROM edges GROUP BY item)
SELECT item, popularity FROM pop
WHERE popularity <= (SELECT quantile_cont(popularity, 0.999) FROM pop) AND item NOT IN ({DENYLIST})"""
HEAVY_ACTOR_FILTER_SQL = f"""WITH {Q_EDGES}, t AS (SELECT actor, sum(interactions) AS total FROM edges GROUP BY actor)
SELECT e.actor, e.item, e.interactions FROM edges e JOIN t USING (actor)
WHERE t.total <= (SELECT quantile_cont(total, 0.99) FROM t)"""
HEAVY_ITEM_FILTER_SQL = f"""WITH {Q_EDGES}, t AS (SELECT item, sum(interactions) AS total FROM edges GROUP BY item)
SELECT e.actor, e.item, e.interactions FROM edges e JOIN t USING (item)
WHERE t.total <= (SELECT quantile_cont(total, 0.999) FROM t)"""
CONTRACT_SIMILARITY_SQL = f"""WITH {Q_EDGES}, {CLEAN}, {cosine_select('kept', '', key='item', via='actor')}
SELECT item_1, item_2, similarity FROM scores"""


def _window_scores(days: int) -> str:
    return ",\n".join(
        [
            window_edges_cte("2022-12-31", days, name=f"e{days}"),
            clean_cte(edges=f"e{days}", name=f"k{days}"),
            cosine_select(f"k{days}", suffix=str(days)),
        ]
    )


MULTI_WINDOW_SIMILARITY_SQL = (
    "WITH "
    + ",\n".join(_window_scores(d) for d in (7, 30, 92))
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT CAST({d} AS INTEGER) AS window_days, actor_1, actor_2, similarity FROM scores{d}" for d in (7, 30, 92)
    )
)
STREAMING_TRAILING_WINDOW_SIMILARITY_SQL = f"WITH {_window_scores(30)} SELECT actor_1, actor_2, similarity FROM scores30"

FLAGS_CTE = f"""{Q_EDGES},
pop AS (SELECT item, count(*) AS popularity FROM edges GROUP BY item),
th AS (SELECT (SELECT quantile_cont(interactions, 0.99) FROM edges) AS ce, (SELECT quantile_cont(popularity, 0.999) FROM pop) AS ci),
f AS (
  SELECT e.actor, e.item, e.interactions, p.popularity,
         e.interactions > th.ce AS cut_edge, p.popularity > th.ci AS cut_item,
         e.item IN ({DENYLIST}) AS cut_denylist, e.actor = e.item AS cut_self
  FROM edges e JOIN pop p USING (item), th),
fk AS (SELECT *, NOT (cut_edge OR cut_item OR cut_denylist OR cut_self) AS kept FROM f)"""

CLEANING_RUN_SUMMARY_SQL = f"""WITH {FLAGS_CTE},
ks AS (SELECT item, count(*) AS n FROM fk WHERE kept GROUP BY item)
SELECT (SELECT count(*) FROM edges) AS edges,
  (SELECT count(DISTINCT actor) FROM edges) AS actors_raw,
  (SELECT count(DISTINCT item) FROM edges) AS items_raw,
  (SELECT ce FROM th) AS edge_cutoff, (SELECT ci FROM th) AS item_cutoff,
  (SELECT count(*) FILTER (WHERE cut_edge) FROM fk) AS cut_edge,
  (SELECT count(*) FILTER (WHERE cut_item) FROM fk) AS cut_item,
  (SELECT count(*) FILTER (WHERE cut_denylist) FROM fk) AS cut_denylist,
  (SELECT count(*) FILTER (WHERE cut_self) FROM fk) AS cut_self,
  (SELECT count(*) FILTER (WHERE kept) FROM fk) AS kept_edges,
  (SELECT count(DISTINCT actor) FILTER (WHERE kept) FROM fk) AS actors,
  (SELECT count(*) FROM ks) AS items,
  (SELECT CAST(coalesce(sum(n * n), 0) AS BIGINT) FROM ks) AS pair_rows"""

_COMBOS = ", ".join(f"({e}, {i}, {d})" for e in ("false", "true") for i in ("false", "true") for d in ("false", "true"))
CLEANING_SENSITIVITY_SQL = f"""WITH {FLAGS_CTE},
combos AS (SELECT * FROM (VALUES {_COMBOS}) t(edge_filter, item_filter, denylist_filter)),
kept AS (
  SELECT c.edge_filter, c.item_filter, c.denylist_filter, fk.item FROM combos c JOIN fk
    ON NOT fk.cut_self AND NOT (c.edge_filter AND fk.cut_edge) AND NOT (c.item_filter AND fk.cut_item)
   AND NOT (c.denylist_filter AND fk.cut_denylist)),
per AS (SELECT edge_filter, item_filter, denylist_filter, item, count(*) AS n FROM kept GROUP BY ALL)
SELECT c.edge_filter, c.item_filter, c.denylist_filter,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS kept_edges, CAST(coalesce(sum(n * n), 0) AS BIGINT) AS pair_rows
FROM combos c LEFT JOIN per USING (edge_filter, item_filter, denylist_filter) GROUP BY ALL"""

PAIR_COST_REPORT_SQL = f"""WITH {FLAGS_CTE},
per AS (SELECT item, count(*) AS actors, count(*) FILTER (WHERE kept) AS kept_actors FROM fk GROUP BY item)
SELECT item, actors, actors * actors AS raw_pairs, kept_actors, kept_actors * kept_actors AS kept_pairs FROM per"""

ITEMS_BY_POPULARITY_SQL = f"""WITH {Q_EDGES}, pop AS (SELECT item, count(*) AS actors FROM edges GROUP BY item)
SELECT item, actors, row_number() OVER (ORDER BY actors DESC, item) AS rank FROM pop"""
TOP_POPULAR_ITEMS_SQL = f"SELECT * FROM ({ITEMS_BY_POPULARITY_SQL}) WHERE rank <= 10"

DENYLIST_AUDIT_SQL = rf"""WITH {Q_EDGES},
per AS (SELECT item, count(*) AS n FROM edges GROUP BY item),
ent AS (SELECT contract_account_id AS entry, count(*) AS listed FROM contract_denylist
        WHERE contract_account_id IS NOT NULL GROUP BY 1),
rem AS (SELECT entry, listed, coalesce(n, 0) AS edges_removed FROM ent LEFT JOIN per ON per.item = ent.entry)
SELECT entry, listed, edges_removed,
  CASE WHEN edges_removed = 0 THEN (
    SELECT min(item) FROM per
    WHERE lower(regexp_replace(item, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(rem.entry, '^\s+|\s+$', '', 'g')))
  END AS near_match
FROM rem"""

_BUCKET = "CASE " + " ".join(f"WHEN s > {b}/10 THEN {b}" for b in range(9, 0, -1)) + " ELSE 0 END"
SIMILARITY_SCORE_HISTOGRAM_SQL = f"""WITH {STANDARD_SCORES_CTE},
off AS (SELECT similarity AS s FROM scores WHERE actor_1 <> actor_2),
b AS (SELECT {_BUCKET} AS bucket, count(*) AS pairs FROM off GROUP BY 1),
tot AS (SELECT count(*) AS n FROM off)
SELECT CAST(r.bucket AS INTEGER) AS bucket, r.bucket / 10 AS lower, (r.bucket + 1) / 10 AS upper,
       coalesce(b.pairs, 0) AS pairs,
       CASE WHEN tot.n > 0 THEN coalesce(b.pairs, 0) / tot.n ELSE 0.0 END AS share
FROM range(10) r(bucket) LEFT JOIN b USING (bucket), tot"""

IDS_CTE = f"""{Q_EDGES}, {CLEAN},
aid AS (SELECT actor AS key, row_number() OVER (ORDER BY actor) - 1 AS id FROM (SELECT DISTINCT actor FROM kept)),
iid AS (SELECT item AS key, row_number() OVER (ORDER BY item) - 1 AS id FROM (SELECT DISTINCT item FROM kept))"""
DENSE_WALLET_IDS_SQL = f"""WITH {IDS_CTE}
SELECT 'actor' AS side, key, id FROM aid UNION ALL SELECT 'item' AS side, key, id FROM iid"""
ENCODED_INCIDENCE_SQL = f"""WITH {IDS_CTE}
SELECT DISTINCT a.id AS actor_id, i.id AS item_id FROM kept k JOIN aid a ON a.key = k.actor JOIN iid i ON i.key = k.item"""
DECODED_COOCCURRENCE_SQL = f"""WITH {IDS_CTE},
ka AS (SELECT k.actor, k.item, a.id FROM kept k JOIN aid a ON a.key = k.actor)
SELECT x.id AS actor_id_1, y.id AS actor_id_2, x.actor AS actor_1, y.actor AS actor_2, count(*) AS shared
FROM ka x JOIN ka y ON x.item = y.item GROUP BY 1, 2, 3, 4"""

TOPK_CTE = f"""{STANDARD_SCORES_CTE},
topk AS (
  SELECT actor_1, actor_2, similarity, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY actor_1 ORDER BY similarity DESC, actor_2) AS rank
    FROM scores WHERE actor_1 <> actor_2) WHERE rank <= 10)"""
SIMILARITY_TOPK_PER_WALLET_SQL = f"WITH {TOPK_CTE} SELECT actor_1, actor_2, similarity, rank FROM topk"
SHARED_CONTRACTS_EXPLAIN_SQL = f"""WITH {TOPK_CTE}
SELECT t.actor_1, t.actor_2, list_sort(list(DISTINCT a.item)) AS shared_items
FROM topk t JOIN kept a ON a.actor = t.actor_1 JOIN kept b ON b.actor = t.actor_2 AND b.item = a.item
GROUP BY 1, 2"""
CONTRACT_RECOMMENDATIONS_SQL = f"""WITH {STANDARD_SCORES_CTE},
votes AS (SELECT s.actor_1 AS actor, k.item, CAST(sum(CAST(s.similarity AS DECIMAL(38, 28))) AS DOUBLE) AS score
          FROM scores s JOIN kept k ON k.actor = s.actor_2 WHERE s.actor_1 <> s.actor_2 GROUP BY 1, 2),
fresh AS (SELECT * FROM votes v
          WHERE score > 0 AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.actor = v.actor AND k.item = v.item))
SELECT actor, item, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY actor ORDER BY score DESC, item) AS rank FROM fresh) WHERE rank <= 10"""
RECOMMENDATION_BACKTEST_SQL = f"""WITH {window_edges_cte("2022-11-30", 61, name="past")},
{window_edges_cte("2022-12-31", 31, name="future")},
{clean_cte("past")},
{cosine_select()},
wallets AS (SELECT DISTINCT actor FROM kept),
known AS (SELECT actor, item FROM past UNION SELECT actor, actor FROM wallets),
fresh AS (SELECT actor, item FROM future SEMI JOIN wallets USING (actor) ANTI JOIN known USING (actor, item)),
votes AS (SELECT s.actor_1 AS actor, k.item, round(CAST(sum(CAST(s.similarity AS DECIMAL(38, 28))) AS DOUBLE), 9) AS score
          FROM scores s JOIN kept k ON k.actor = s.actor_2 WHERE s.actor_1 <> s.actor_2 GROUP BY 1, 2),
popular AS (SELECT item, count(*) AS score FROM kept GROUP BY item),
candidates AS (SELECT 'similar_wallets' AS method, actor, item, score FROM votes WHERE score > 0
               UNION ALL SELECT 'most_popular', actor, item, score FROM wallets CROSS JOIN popular),
best AS (SELECT method, actor, item FROM candidates ANTI JOIN known USING (actor, item)
         QUALIFY row_number() OVER (PARTITION BY method, actor ORDER BY score DESC, item) <= 10),
counts AS (SELECT m.method, count(DISTINCT b.actor) AS wallets, count(b.actor) AS recommended, count(f.actor) AS hits,
                  (SELECT count(*) FROM fresh) AS new_edges
           FROM (VALUES ('similar_wallets'), ('most_popular')) m(method)
           LEFT JOIN best b USING (method) LEFT JOIN fresh f ON f.actor = b.actor AND f.item = b.item GROUP BY 1)
SELECT *, hits / nullif(recommended, 0) AS precision, hits / nullif(new_edges, 0) AS recall FROM counts"""
SUPPLIERS_OF_SAME_PARTS_SQL = f"""WITH edges AS (
  SELECT 'S' || l_suppkey AS actor, 'P' || l_partkey AS item, count(DISTINCT l_orderkey) AS interactions
  FROM lineitem WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL GROUP BY 1, 2),
{clean_cte(denylist=False)},
{cosine_select()}
SELECT actor_1 AS wallet_1, actor_2 AS wallet_2, similarity FROM scores"""
BOT_LOOKALIKE_WALLETS_SQL = f"""WITH {STANDARD_SCORES_CTE}
SELECT s.actor_1 AS seed, s.actor_2 AS wallet, s.similarity, l.is_bot AS labelled
FROM scores s LEFT JOIN wallet_labels l ON l.account_id = s.actor_2
WHERE s.actor_1 IN (SELECT account_id FROM wallet_labels WHERE is_bot = 1)
  AND s.actor_1 <> s.actor_2 AND s.similarity >= 0.5 - 1e-12"""
NEW_WALLET_LOOKALIKES_SQL = f"""WITH {STANDARD_SCORES_CTE},
c AS (SELECT s.*, row_number() OVER (PARTITION BY s.actor_1 ORDER BY s.similarity DESC, s.actor_2) AS rank
      FROM scores s
      WHERE s.actor_1 IN (SELECT account_id FROM accounts
                          WHERE CAST(created_at AS DATE) BETWEEN DATE '2022-10-01' AND DATE '2022-12-31')
        AND s.actor_2 IN (SELECT account_id FROM accounts
                          WHERE created_at IS NULL OR CAST(created_at AS DATE) < DATE '2022-10-01'))
SELECT actor_1 AS new_wallet, actor_2 AS older_wallet, similarity, CAST(rank AS INTEGER) AS rank FROM c WHERE rank <= 5"""
CODE_HASH_SIMILARITY_SQL = f"""WITH {Q_EDGES},
base AS (SELECT * FROM edges WHERE actor <> item AND item NOT IN ({DENYLIST})),
mapped AS (SELECT b.actor, coalesce(c.code_hash, b.item) AS item, CAST(sum(b.interactions) AS BIGINT) AS interactions
           FROM base b LEFT JOIN contracts c ON c.contract_account_id = b.item GROUP BY 1, 2),
{clean_cte(edges='mapped', denylist=False)},
{cosine_select()}
SELECT actor_1, actor_2, similarity FROM scores"""
ACTION_GRAPH_SIMILARITY_SQL = f"""WITH edges AS (
  SELECT receipt_predecessor_account_id AS actor, receipt_receiver_account_id AS item,
         count(DISTINCT receipt_id) AS interactions
  FROM action_receipt_actions
  WHERE starts_with(blob_name, '{ACT_PREFIX}') AND receipt_id IS NOT NULL
    AND receipt_predecessor_account_id IS NOT NULL AND receipt_receiver_account_id IS NOT NULL
  GROUP BY 1, 2),
{CLEAN},
{cosine_select()}
SELECT actor_1, actor_2, similarity FROM scores"""

MANIFEST_CTE = f"""manifest AS (
  SELECT name,
         string_split(name, '/')[1] AS network,
         CASE WHEN len(string_split(name, '/')) >= 2 THEN string_split(name, '/')[2] END AS granularity,
         CASE WHEN len(string_split(name, '/')) >= 3 THEN string_split(name, '/')[3] END AS entity,
         {_day_after_entity('name')} AS file_day,
         starts_with(string_split(name, '/')[-1], '_') AS is_marker,
         size
  FROM blob_listing)"""
BLOB_MANIFEST_SQL = f"WITH {MANIFEST_CTE} SELECT * FROM manifest"


def _selection(end: str, days: int) -> str:
    start = f"(DATE '{end}' - INTERVAL {days - 1} DAY)::DATE"
    parts = [
        f"SELECT '{e}' AS entity, name, file_day FROM manifest WHERE contains(name, 'mainnet/daily_data/{e}/') "
        f"AND NOT is_marker AND file_day BETWEEN {start} AND DATE '{end}'"
        for e in ("transactions", "action_receipt_actions")
    ]
    return "\nUNION ALL\n".join(parts)


WINDOW_FILE_SELECTION_SQL = f"WITH {MANIFEST_CTE} {_selection(*DAILY)}"
WINDOW_GAP_REPORT_SQL = f"""WITH {MANIFEST_CTE}, sel AS ({_selection(*QUARTER)}),
cal AS (SELECT e.entity, CAST(d AS DATE) AS day
        FROM (VALUES ('transactions'), ('action_receipt_actions')) e(entity),
             generate_series(TIMESTAMP '2022-10-01', TIMESTAMP '2022-12-31', INTERVAL 1 DAY) g(d))
SELECT entity, day FROM cal WHERE NOT EXISTS (SELECT 1 FROM sel WHERE sel.entity = cal.entity AND sel.file_day = cal.day)"""
SOURCE_COVERAGE_REPORT_SQL = f"""WITH {MANIFEST_CTE}
SELECT network, granularity, entity, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes,
       min(file_day) AS first_day, max(file_day) AS last_day, count(*) FILTER (WHERE file_day IS NULL) AS undated
FROM manifest WHERE NOT is_marker GROUP BY 1, 2, 3"""

LATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, file_day, count(*) AS rows,
       count(*) FILTER (WHERE CAST(block_timestamp AS DATE) < file_day) AS late_rows,
       CAST(coalesce(max(file_day - CAST(block_timestamp AS DATE)) FILTER (WHERE CAST(block_timestamp AS DATE) < file_day), 0) AS INTEGER) AS max_lag_days
FROM (SELECT *, {day} AS file_day FROM {t}) WHERE file_day IS NOT NULL GROUP BY file_day"""
    for e, t, day in (
        ("transactions", "signed_transactions", TX_DAY),
        ("action_receipt_actions", "action_receipt_actions", ACT_DAY),
    )
)
DUPLICATE_ROWS_REPORT_SQL = """WITH t AS (SELECT *, split_part(blob_name, '/', 1) AS network FROM signed_transactions),
r AS (SELECT network, count(*) AS rows FROM t GROUP BY 1),
d AS (SELECT network, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM t) GROUP BY 1),
h AS (SELECT network, count(*) AS hashes, count(*) FILTER (WHERE files > 1) AS multi_file_hashes
      FROM (SELECT network, transaction_hash, count(DISTINCT blob_name) AS files FROM t GROUP BY 1, 2) GROUP BY 1)
SELECT network, rows, distinct_rows, hashes, multi_file_hashes FROM r JOIN d USING (network) JOIN h USING (network)"""
TRANSACTIONS_QUARANTINE_SQL = f"""WITH t AS (
  SELECT transaction_hash, blob_name, signer_account_id AS s, receiver_account_id AS r,
         converted_into_receipt_id AS c, {TX_DAY} AS fd
  FROM signed_transactions WHERE starts_with(blob_name, '{TX_PREFIX}'))
SELECT transaction_hash, blob_name, 'null_signer' AS reason FROM t WHERE s IS NULL OR s = ''
UNION SELECT transaction_hash, blob_name, 'null_receiver' FROM t WHERE r IS NULL OR r = ''
UNION SELECT transaction_hash, blob_name, 'null_receipt' FROM t WHERE c IS NULL OR c = ''
UNION SELECT transaction_hash, blob_name, 'undated_file' FROM t WHERE fd IS NULL"""
WALLET_ACTIVITY_PROFILE_SQL = f"""SELECT signer_account_id AS signer, count(DISTINCT transaction_hash) AS transactions,
  count(DISTINCT receiver_account_id) AS receivers, count(DISTINCT CAST(block_timestamp AS DATE)) AS active_days,
  min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen,
  count(DISTINCT transaction_hash) FILTER (WHERE receiver_account_id = signer_account_id) AS self_calls,
  count(DISTINCT transaction_hash) FILTER (WHERE status = 'FAILURE') AS failed
FROM signed_transactions
WHERE starts_with(blob_name, '{TX_PREFIX}') AND signer_account_id IS NOT NULL GROUP BY 1"""
CONTRACT_DAILY_ACTIVITY_SQL = f"""SELECT receiver_account_id AS receiver, CAST(block_timestamp AS DATE) AS day,
  count(DISTINCT transaction_hash) AS transactions, count(DISTINCT signer_account_id) AS users
FROM signed_transactions WHERE starts_with(blob_name, '{TX_PREFIX}') AND receiver_account_id IS NOT NULL GROUP BY 1, 2"""
WALLET_CATEGORY_MIX_SQL = f"""WITH {Q_EDGES},
m AS (SELECT e.actor,
             CASE WHEN c.contract_account_id IS NULL THEN 'not_contract' WHEN c.category IS NULL THEN 'unknown'
                  ELSE c.category END AS category, e.interactions
      FROM edges e LEFT JOIN contracts c ON c.contract_account_id = e.item),
g AS (SELECT actor, category, CAST(sum(interactions) AS BIGINT) AS interactions FROM m GROUP BY 1, 2)
SELECT actor, category, interactions, interactions / sum(interactions) OVER (PARTITION BY actor) AS share FROM g"""

_NAMES = (
    "START_DATE", "DATES_RANGE", "REMOVE_CONTRACTS", "REMOVE_WALLETS_PERCENTILE",
    "REMOVE_CONTRACTS_PERCENTILE", "DATA_NETWORK", "DATA_GRANULARITY", "OUTPUT_COLLECTION",
)
_PCT = r"' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *'"
RUN_SETTINGS_VALIDATION_SQL = (
    "WITH l AS (SELECT profile, name, arg_max_null(value, line_no) AS value FROM run_settings\n"
    "           WHERE NOT starts_with(name, '#') GROUP BY 1, 2),\n"
    "w AS (SELECT profile, "
    + ", ".join(f"max(value) FILTER (WHERE name = '{n}') AS v_{n}" for n in _NAMES)
    + " FROM l GROUP BY profile),\n"
    + f"""p AS (SELECT profile,
  CASE WHEN regexp_full_match(v_START_DATE, '[0-9]{{8}}') THEN CAST(try_strptime(v_START_DATE, '%d%m%Y') AS DATE) END AS end_date,
  CASE WHEN regexp_full_match(v_DATES_RANGE, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(v_DATES_RANGE) AS INTEGER) >= 1
       THEN TRY_CAST(trim(v_DATES_RANGE) AS INTEGER) END AS days,
  CASE WHEN regexp_full_match(v_REMOVE_WALLETS_PERCENTILE, {_PCT})
        AND TRY_CAST(trim(v_REMOVE_WALLETS_PERCENTILE) AS DOUBLE) BETWEEN 0 AND 100
       THEN TRY_CAST(trim(v_REMOVE_WALLETS_PERCENTILE) AS DOUBLE) END AS edge_percentile,
  CASE WHEN regexp_full_match(v_REMOVE_CONTRACTS_PERCENTILE, {_PCT})
        AND TRY_CAST(trim(v_REMOVE_CONTRACTS_PERCENTILE) AS DOUBLE) BETWEEN 0 AND 100
       THEN TRY_CAST(trim(v_REMOVE_CONTRACTS_PERCENTILE) AS DOUBLE) END AS item_percentile,
  CASE WHEN v_REMOVE_CONTRACTS IS NOT NULL THEN list_filter(string_split(v_REMOVE_CONTRACTS, ','), lambda x: x <> '') END AS denylist,
  v_DATA_NETWORK, v_DATA_GRANULARITY,
  CASE WHEN v_OUTPUT_COLLECTION IS NOT NULL AND v_OUTPUT_COLLECTION <> '' THEN v_OUTPUT_COLLECTION END AS output_collection
FROM w),
b AS (SELECT *, list_sort(list_filter([
    CASE WHEN end_date IS NULL THEN 'START_DATE' END,
    CASE WHEN days IS NULL THEN 'DATES_RANGE' END,
    CASE WHEN denylist IS NULL THEN 'REMOVE_CONTRACTS' END,
    CASE WHEN edge_percentile IS NULL THEN 'REMOVE_WALLETS_PERCENTILE' END,
    CASE WHEN item_percentile IS NULL THEN 'REMOVE_CONTRACTS_PERCENTILE' END,
    CASE WHEN v_DATA_NETWORK IS DISTINCT FROM 'mainnet' THEN 'DATA_NETWORK' END,
    CASE WHEN v_DATA_GRANULARITY IS DISTINCT FROM 'daily' THEN 'DATA_GRANULARITY' END,
    CASE WHEN output_collection IS NULL THEN 'OUTPUT_COLLECTION' END], lambda x: x IS NOT NULL)) AS bad FROM p)
SELECT profile, len(bad) = 0 AS valid, bad AS bad_settings, end_date, days, edge_percentile, item_percentile,
       denylist, output_collection FROM b"""
)

_SCORE = r"CASE WHEN regexp_full_match(similarity, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(similarity) AS DOUBLE) END"
STORED_SIMILARITY_VALIDATION_SQL = f"""WITH d AS (SELECT *, {_SCORE} AS score FROM stored_similarity),
pc AS (SELECT wallet_1, wallet_2, count(*) AS n FROM stored_similarity GROUP BY 1, 2)
SELECT _id, wallet_1, wallet_2, score, list_sort(list_filter([
    CASE WHEN score IS NULL THEN 'unparsable' END,
    CASE WHEN score <= 0 OR score > 1 + 1e-12 THEN 'out_of_range' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM stored_similarity m WHERE m.wallet_1 = d.wallet_2 AND m.wallet_2 = d.wallet_1)
         THEN 'no_mirror' END,
    CASE WHEN (SELECT n FROM pc WHERE pc.wallet_1 = d.wallet_1 AND pc.wallet_2 = d.wallet_2) > 1 THEN 'repeated_pair' END
  ], lambda x: x IS NOT NULL)) AS problems
FROM d"""
SIMILARITY_DRIFT_SQL = f"""WITH {STANDARD_SCORES_CTE},
old AS (SELECT wallet_1, wallet_2, max(score) AS old_score
        FROM (SELECT wallet_1, wallet_2, {_SCORE} AS score FROM stored_similarity) WHERE score IS NOT NULL GROUP BY 1, 2),
new AS (SELECT actor_1 AS wallet_1, actor_2 AS wallet_2, similarity AS new_score FROM scores)
SELECT coalesce(o.wallet_1, n.wallet_1) AS wallet_1, coalesce(o.wallet_2, n.wallet_2) AS wallet_2,
  CASE WHEN o.old_score IS NULL THEN 'added' WHEN n.new_score IS NULL THEN 'removed'
       WHEN abs(n.new_score - o.old_score) > 1e-9 THEN 'changed' ELSE 'same' END AS status,
  o.old_score, n.new_score
FROM old o FULL OUTER JOIN new n ON o.wallet_1 = n.wallet_1 AND o.wallet_2 = n.wallet_2"""

# The 'daily' profile of the fixed settings table: 30 days ending 2022-12-12,
# percentiles 99 and 99.9, and this comma list as the denylist.
DAILY_PROFILE_DENYLIST = "SELECT unnest(['hub.selzizo1.near', 'token.mizitu2.near', 'router.bovakka4.near'])"
SIMILARITY_BATCH_JOB_SQL = f"""WITH {D_EDGES},
{clean_cte(denylist=DAILY_PROFILE_DENYLIST)},
{cosine_select()}
SELECT actor_1, actor_2, similarity FROM scores"""
EDGES_CSV_EXPORT_SQL = f"""WITH {D_EDGES}
SELECT actor AS signer_account_id, item AS receiver_account_id, interactions AS interactions_num FROM edges"""
DELETED_WALLET_PURGE_SQL = """SELECT _id, wallet_1, wallet_2, similarity, written_at FROM stored_similarity s
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.deleted_at IS NOT NULL AND a.account_id IN (s.wallet_1, s.wallet_2))"""

STREAMING_RECEIVER_POPULARITY_SQL = f"""SELECT receiver_account_id AS receiver, count(DISTINCT signer_account_id) AS users,
  count(DISTINCT transaction_hash) AS transactions
FROM signed_transactions WHERE starts_with(blob_name, '{TX_PREFIX}') AND receiver_account_id IS NOT NULL GROUP BY 1"""
STREAMING_BOT_ALERTS_SQL = f"""SELECT signer_account_id AS signer, date_trunc('hour', block_timestamp) AS window_start,
  count(DISTINCT transaction_hash) AS transactions
FROM signed_transactions WHERE starts_with(blob_name, '{TX_PREFIX}') AND signer_account_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT transaction_hash) >= 3"""
STREAMING_CLEAN_TRANSACTIONS_SQL = f"""SELECT DISTINCT * EXCLUDE (blob_name) FROM signed_transactions
WHERE {TX_DAY} - CAST(block_timestamp AS DATE) <= 1"""
STREAMING_BOUNDED_RECEIPT_MATCH_SQL = f"""WITH t AS (SELECT * FROM signed_transactions WHERE starts_with(blob_name, '{TX_PREFIX}')),
a AS (SELECT * FROM action_receipt_actions WHERE starts_with(blob_name, '{ACT_PREFIX}'))
SELECT signer_account_id AS actor, receiver_account_id AS item, count(*) AS interactions FROM (
  SELECT DISTINCT t.signer_account_id, t.receiver_account_id, t.converted_into_receipt_id FROM t JOIN a
    ON t.converted_into_receipt_id = a.receipt_id
   AND a.block_timestamp BETWEEN t.block_timestamp AND t.block_timestamp + INTERVAL 24 HOUR
  WHERE t.signer_account_id IS NOT NULL AND t.receiver_account_id IS NOT NULL)
GROUP BY 1, 2"""
STREAMING_DAILY_EDGES_LATE_CUTOFF_SQL = f"""WITH t AS (SELECT *, {TX_DAY} AS fd FROM signed_transactions)
SELECT d AS day, s AS actor, r AS item, count(*) AS interactions FROM (
  SELECT DISTINCT CAST(block_timestamp AS DATE) AS d, signer_account_id AS s, receiver_account_id AS r,
         converted_into_receipt_id AS c
  FROM t WHERE fd IS NOT NULL AND fd - CAST(block_timestamp AS DATE) <= 1
    AND signer_account_id IS NOT NULL AND receiver_account_id IS NOT NULL
    AND converted_into_receipt_id IN (SELECT receipt_id FROM action_receipt_actions
                                      WHERE starts_with(blob_name, '{ACT_PREFIX}') AND receipt_id IS NOT NULL))
GROUP BY 1, 2, 3"""
STREAMING_FILE_INGEST_SQL = f"""SELECT 'transactions' AS entity, blob_name, count(*) AS rows FROM signed_transactions
WHERE starts_with(blob_name, '{TX_PREFIX}') GROUP BY 2
UNION ALL
SELECT 'action_receipt_actions' AS entity, blob_name, count(*) AS rows FROM action_receipt_actions
WHERE starts_with(blob_name, '{ACT_PREFIX}') GROUP BY 2"""

PURCHASE_SIMILARITY_SQL = """WITH tx AS (
  SELECT DISTINCT 'c' || o_custkey AS actor, 'p' || l_partkey AS item, o_orderkey AS receipt_id
  FROM orders JOIN lineitem ON l_orderkey = o_orderkey
  WHERE CAST(o_orderdate AS DATE) BETWEEN DATE '1998-12-31' - 364 AND DATE '1998-12-31'),
actions AS (
  SELECT l_orderkey AS receipt_id FROM lineitem
  WHERE CAST(l_shipdate AS DATE) BETWEEN DATE '1998-12-31' - 364 AND DATE '1998-12-31'),
edges AS (
  SELECT actor, item, count(*) AS interactions FROM tx
  WHERE receipt_id IN (SELECT receipt_id FROM actions) GROUP BY actor, item),
pop AS (SELECT item, count(*) AS actors FROM edges GROUP BY item),
clean AS (
  SELECT actor, item FROM edges
  WHERE interactions <= (SELECT quantile_cont(interactions, 0.99) FROM edges)
    AND item IN (SELECT item FROM pop WHERE actors <= (SELECT quantile_cont(actors, 0.999) FROM pop))
    AND item NOT IN ('p1', 'p2', 'p3') AND actor <> item),
deg AS (SELECT actor, item, count(*) OVER (PARTITION BY actor) AS degree FROM clean)
SELECT a.actor AS actor_1, b.actor AS actor_2,
       count(*) / (sqrt(a.degree) * sqrt(b.degree)) AS similarity
FROM deg a JOIN deg b ON a.item = b.item
GROUP BY a.actor, b.actor, a.degree, b.degree"""

# Job name -> the statement of what it returns.
STATEMENTS = {
    "daily_edges_ingest": DAILY_EDGES_INGEST_SQL,
    "matched_window_transactions": MATCHED_WINDOW_TRANSACTIONS_SQL,
    "testnet_daily_edges": TESTNET_DAILY_EDGES_SQL,
    "edges_by_day": EDGES_BY_DAY_SQL,
    "unmatched_receipts_report": UNMATCHED_RECEIPTS_REPORT_SQL,
    "similarity_from_edges": SIMILARITY_FROM_EDGES_SQL,
    "cleaned_edges": CLEANED_EDGES_SQL,
    "actor_norms": ACTOR_NORMS_SQL,
    "allowed_items": ALLOWED_ITEMS_SQL,
    "heavy_actor_filter": HEAVY_ACTOR_FILTER_SQL,
    "heavy_item_filter": HEAVY_ITEM_FILTER_SQL,
    "contract_similarity": CONTRACT_SIMILARITY_SQL,
    "multi_window_similarity": MULTI_WINDOW_SIMILARITY_SQL,
    "dense_wallet_ids": DENSE_WALLET_IDS_SQL,
    "encoded_incidence": ENCODED_INCIDENCE_SQL,
    "decoded_cooccurrence": DECODED_COOCCURRENCE_SQL,
    "similarity_topk_per_wallet": SIMILARITY_TOPK_PER_WALLET_SQL,
    "shared_contracts_explain": SHARED_CONTRACTS_EXPLAIN_SQL,
    "contract_recommendations": CONTRACT_RECOMMENDATIONS_SQL,
    "recommendation_backtest": RECOMMENDATION_BACKTEST_SQL,
    "bot_lookalike_wallets": BOT_LOOKALIKE_WALLETS_SQL,
    "new_wallet_lookalikes": NEW_WALLET_LOOKALIKES_SQL,
    "code_hash_similarity": CODE_HASH_SIMILARITY_SQL,
    "action_graph_similarity": ACTION_GRAPH_SIMILARITY_SQL,
    "blob_manifest": BLOB_MANIFEST_SQL,
    "window_file_selection": WINDOW_FILE_SELECTION_SQL,
    "window_gap_report": WINDOW_GAP_REPORT_SQL,
    "source_coverage_report": SOURCE_COVERAGE_REPORT_SQL,
    "late_rows_report": LATE_ROWS_REPORT_SQL,
    "duplicate_rows_report": DUPLICATE_ROWS_REPORT_SQL,
    "transactions_quarantine": TRANSACTIONS_QUARANTINE_SQL,
    "wallet_activity_profile": WALLET_ACTIVITY_PROFILE_SQL,
    "contract_daily_activity": CONTRACT_DAILY_ACTIVITY_SQL,
    "wallet_category_mix": WALLET_CATEGORY_MIX_SQL,
    "edges_incremental_merge": DAILY_EDGES_INGEST_SQL,
    "streaming_edge_counts": QUARTER_EDGES_SQL,
    "streaming_receiver_popularity": STREAMING_RECEIVER_POPULARITY_SQL,
    "streaming_bot_alerts": STREAMING_BOT_ALERTS_SQL,
    "streaming_clean_transactions": STREAMING_CLEAN_TRANSACTIONS_SQL,
    "streaming_bounded_receipt_match": STREAMING_BOUNDED_RECEIPT_MATCH_SQL,
    "streaming_daily_edges_late_cutoff": STREAMING_DAILY_EDGES_LATE_CUTOFF_SQL,
    "streaming_similarity_refresh": SIMILARITY_FROM_EDGES_SQL,
    "streaming_trailing_window_similarity": STREAMING_TRAILING_WINDOW_SIMILARITY_SQL,
    "streaming_file_ingest": STREAMING_FILE_INGEST_SQL,
    "purchase_similarity": PURCHASE_SIMILARITY_SQL,
}
