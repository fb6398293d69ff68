"""Jobs over one rule version: keys, grantees, atoms, clauses, compiled policies and checks.

Every job takes ``(spark, base_dir)`` plus options; ``version=None`` means
the latest rule version, the rule set a sync installs now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.operators import catalog as C
from rowguard.operators import rules as R
from rowguard.operators.compile import POLICY_COLUMNS, compile_policies
from rowguard.operators.compile import policy_hash as _policy_hash
from rowguard.operators.compile import policy_name_collisions as _collisions
from rowguard.operators.compile import policy_names as _policy_names
from rowguard.operators.compile import table_access_summary as _table_summary
from rowguard.operators.compile import widest_policies as _widest
from rowguard.operators.simplify import simplify_policies
from rowguard.plans.sync import compile_valid
from rowguard.plans.warehouse import LEDGER, Warehouse
from rowguard.schemas import KEY4, RULE_TEXT
from rowguard.session import case_sensitive


def rules_complete_key(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Rule rows whose project, dataset, table and user are all filled."""
    return R.complete_key(Warehouse(spark, base_dir).rules(version)).select("rule_seq", *RULE_TEXT)


def grantee_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every grantee spelling in any rule version with its installed ``user:`` form.

    Two columns differ only by case, so a reader of the stored result has to be case-sensitive too.
    """
    return R.grantee_normalize(Warehouse(case_sensitive(spark), base_dir).all_rules())


def rule_pairs(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """One row per rule row and numbered (dimension, condition) pair."""
    return R.rule_pairs(Warehouse(spark, base_dir).rules(version))


def rule_atoms(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Predicate atoms of each rule row from its complete pairs."""
    return R.rule_atoms(Warehouse(spark, base_dir).rules(version))


def rule_clauses(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Each rule row's atoms ANDed into one parenthesised clause."""
    return R.rule_clauses(Warehouse(spark, base_dir).rules(version))


def rules_existing_tables(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Complete rule rows whose table exists in the target catalog."""
    w = Warehouse(spark, base_dir)
    return R.rules_existing_tables(w.rules(version), w.targets()).select("rule_seq", *RULE_TEXT)


def rules_without_atoms(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Grantee groups that compile to no policy because no row has a complete pair."""
    return R.rules_without_atoms(Warehouse(spark, base_dir).rules(version))


def policy_names(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Policy identifier of every (table, grantee) the rules name."""
    return _policy_names(Warehouse(spark, base_dir).rules(version))


def policy_compile(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """One named, fingerprinted filter per existing table and grantee."""
    w = Warehouse(spark, base_dir)
    return compile_policies(w.rules(version), w.targets()).select(*POLICY_COLUMNS)


def policy_compile_raw_grouping(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Compile grouping by the raw grantee spelling, prefixing afterwards.

    Two columns differ only by case, so a reader of the stored result has to be case-sensitive too.
    """
    w = Warehouse(case_sensitive(spark), base_dir)
    c = compile_policies(w.rules(version), w.targets(), raw_grouping=True)
    return c.select(
        "proyecto", "dataset", "tabla", F.col("raw_usuario").alias("Usuario"), "usuario",
        "policy_name", "condiciones", "hash_id",
    )


def policy_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every installed policy's filter."""
    return _policy_hash(Warehouse(spark, base_dir).catalog())


def policy_hash_last_row(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """The older fingerprint: atoms of each group's last rule row only."""
    w = Warehouse(spark, base_dir)
    c = compile_policies(w.rules(version), w.targets(), hash_mode="last_row")
    return c.select("proyecto", "dataset", "tabla", "usuario", "hash_id")


def policy_name_collisions(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Different compiled grantees on one table whose policy names coincide."""
    w = Warehouse(spark, base_dir)
    return _collisions(compile_policies(w.rules(version), w.targets()))


def rule_issues(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Rule rows a sync would skip, weaken or overwrite silently, with the reason."""
    w = Warehouse(spark, base_dir)
    return R.rule_issues(w.rules(version), w.targets())


def atom_validation(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Atoms naming unknown columns or able to break out of their clause."""
    w = Warehouse(spark, base_dir)
    return R.atom_validation(w.rules(version), w.targets())


def grantee_spelling_merges(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Grantees written with and without ``user:`` that merge into one policy."""
    return R.grantee_spelling_merges(Warehouse(spark, base_dir).rules(version))


def rules_duplicate_rows(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Rule rows repeated within a version."""
    return R.rules_duplicate_rows(Warehouse(spark, base_dir).rules(version))


def rule_version_diff(spark: SparkSession, base_dir: str, version_a: int = 1, version_b: int = 2) -> DataFrame:
    """Rule rows added or removed between two versions, before compiling."""
    return R.rule_version_diff(Warehouse(spark, base_dir).all_rules(), version_a, version_b)


def table_access_summary(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Per protected table: compiled grantees, clauses and the longest filter."""
    w = Warehouse(spark, base_dir)
    return _table_summary(compile_policies(w.rules(version), w.targets(), with_stats=True))


def widest_policies(spark: SparkSession, base_dir: str, version: int | None = None, n: int = 20) -> DataFrame:
    """The compiled policies with the most clauses (the slowest to evaluate)."""
    w = Warehouse(spark, base_dir)
    return _widest(compile_policies(w.rules(version), w.targets(), with_stats=True), n)


def user_access_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per grantee: installed policies, tables, projects and the last change."""
    return C.user_access_summary(Warehouse(spark, base_dir).catalog())


def orphan_policies(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Generated policies on tables the rules no longer name (a sync keeps them)."""
    w = Warehouse(spark, base_dir)
    return C.orphan_policies(w.catalog(), w.rules(version))


def policy_list(spark: SparkSession, base_dir: str, table: tuple[str, str, str] = LEDGER) -> DataFrame:
    """Policies installed on one protected table."""
    return C.list_policies(Warehouse(spark, base_dir).catalog(), *table)


def policy_revoke(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Installed policies split into those a sync revokes and those it keeps."""
    w = Warehouse(spark, base_dir)
    return C.revoke_split(w.catalog(), w.rules(version))


def sync_dry_run(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """What a sync would drop and create, writing nothing."""
    w = Warehouse(spark, base_dir)
    rules = w.rules(version)
    return C.dry_run(w.catalog(), rules, compile_policies(rules, w.targets()))


def policy_simplify(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """The policies that a sync of one rule version installs, without clauses that others cover."""
    w = Warehouse(spark, base_dir)
    rules = w.rules(version)
    installed, _ = compile_valid(rules, w.targets())
    return simplify_policies(rules).join(installed.select(*KEY4), KEY4, "left_semi")


def quarantined_policies(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """Policies a sync of one rule version leaves out, with each flagged atom and its reason."""
    from rowguard.plans.sync import quarantined_atoms

    w = Warehouse(spark, base_dir)
    return quarantined_atoms(w.rules(version), w.targets())


def rules_vs_catalog_drift(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """add / remove / change / keep per policy for a sync of one rule version."""
    w = Warehouse(spark, base_dir)
    rules = w.rules(version)
    return C.rules_vs_catalog(w.catalog(), rules, compile_policies(rules, w.targets()))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their names. Used by the test suite.

# Rule rows of the latest version.
LATEST_RULES_SQL = "SELECT * FROM access_rules WHERE version = (SELECT max(version) FROM access_rules)"

# Complete-key rule rows of the latest version with their installed grantee (g_usuario).
COMPLETE_RULES_SQL = f"""
SELECT r.*, CASE WHEN starts_with(r.Usuario, 'user:') THEN r.Usuario ELSE 'user:' || r.Usuario END AS g_usuario
FROM ({LATEST_RULES_SQL}) r
WHERE r.Proyecto IS NOT NULL AND r.Proyecto <> '' AND r.Dataset IS NOT NULL AND r.Dataset <> ''
  AND r.Tabla IS NOT NULL AND r.Tabla <> '' AND r.Usuario IS NOT NULL AND r.Usuario <> ''
"""

# Clause of each complete rule row whose table exists (NULL clause: no atoms).
EXISTING_CLAUSES_SQL = f"""
SELECT k.*,
  CASE WHEN k.Dimension_1 IS NOT NULL AND k.Condicion_1 IS NOT NULL AND k.Dimension_2 IS NOT NULL AND k.Condicion_2 IS NOT NULL
         THEN '(' || k.Dimension_1 || ' ' || k.Condicion_1 || ' AND ' || k.Dimension_2 || ' ' || k.Condicion_2 || ')'
       WHEN k.Dimension_1 IS NOT NULL AND k.Condicion_1 IS NOT NULL THEN '(' || k.Dimension_1 || ' ' || k.Condicion_1 || ')'
       WHEN k.Dimension_2 IS NOT NULL AND k.Condicion_2 IS NOT NULL THEN '(' || k.Dimension_2 || ' ' || k.Condicion_2 || ')'
  END AS clause
FROM ({COMPLETE_RULES_SQL}) k
WHERE EXISTS (SELECT 1 FROM target_tables t WHERE t.proyecto = k.Proyecto AND t.dataset = k.Dataset AND t.tabla = k.Tabla)
"""

# One compiled policy per (table, grantee) of the latest version.
COMPILED_POLICIES_SQL = f"""
SELECT proyecto, dataset, tabla, usuario,
  regexp_replace('rls_' || proyecto || '_' || dataset || '_' || tabla || '_' || usuario, '[^a-zA-Z0-9_]', '_', 'g') AS policy_name,
  condiciones,
  sha256(proyecto || '|' || dataset || '|' || usuario || '|' || condiciones) AS hash_id,
  clauses, length(condiciones) AS chars
FROM (
  SELECT Proyecto AS proyecto, Dataset AS dataset, Tabla AS tabla, g_usuario AS usuario,
         string_agg(clause, ' OR ' ORDER BY rule_seq) AS condiciones, count(clause) AS clauses
  FROM ({EXISTING_CLAUSES_SQL}) c
  GROUP BY 1, 2, 3, 4
) p
WHERE condiciones IS NOT NULL
"""

POLICY_COMPILE_SQL = f"SELECT proyecto, dataset, tabla, usuario, policy_name, condiciones, hash_id FROM ({COMPILED_POLICIES_SQL})"

RULES_COMPLETE_KEY_SQL = f"""
SELECT rule_seq, Proyecto, Dataset, Tabla, Usuario, Dimension_1, Condicion_1, Dimension_2, Condicion_2
FROM ({COMPLETE_RULES_SQL})
"""

GRANTEE_NORMALIZE_SQL = """
SELECT DISTINCT Usuario, CASE WHEN starts_with(Usuario, 'user:') THEN Usuario ELSE 'user:' || Usuario END AS usuario
FROM access_rules WHERE Usuario IS NOT NULL AND Usuario <> ''
"""

RULE_PAIRS_SQL = f"""
SELECT rule_seq, 1 AS pair, Dimension_1 AS dimension, Condicion_1 AS condicion FROM ({LATEST_RULES_SQL})
UNION ALL
SELECT rule_seq, 2 AS pair, Dimension_2 AS dimension, Condicion_2 AS condicion FROM ({LATEST_RULES_SQL})
"""

RULE_ATOMS_SQL = f"""
SELECT rule_seq, pair, dimension || ' ' || condicion AS atom FROM ({RULE_PAIRS_SQL})
WHERE dimension IS NOT NULL AND condicion IS NOT NULL
"""

RULE_CLAUSES_SQL = f"""
SELECT rule_seq, count(*) AS natoms, '(' || string_agg(atom, ' AND ' ORDER BY pair) || ')' AS clause
FROM ({RULE_ATOMS_SQL}) GROUP BY rule_seq
"""

RULES_EXISTING_TABLES_SQL = f"""
SELECT rule_seq, Proyecto, Dataset, Tabla, Usuario, Dimension_1, Condicion_1, Dimension_2, Condicion_2
FROM ({EXISTING_CLAUSES_SQL})
"""

RULES_WITHOUT_ATOMS_SQL = f"""
SELECT Proyecto AS proyecto, Dataset AS dataset, Tabla AS tabla, g_usuario AS usuario, count(*) AS nrows
FROM ({COMPLETE_RULES_SQL})
GROUP BY 1, 2, 3, 4
HAVING sum(CASE WHEN (Dimension_1 IS NOT NULL AND Condicion_1 IS NOT NULL)
                  OR (Dimension_2 IS NOT NULL AND Condicion_2 IS NOT NULL) THEN 1 ELSE 0 END) = 0
"""

POLICY_NAMES_SQL = f"""
SELECT proyecto, dataset, tabla, usuario,
  regexp_replace('rls_' || proyecto || '_' || dataset || '_' || tabla || '_' || usuario, '[^a-zA-Z0-9_]', '_', 'g') AS policy_name
FROM (SELECT DISTINCT Proyecto AS proyecto, Dataset AS dataset, Tabla AS tabla, g_usuario AS usuario FROM ({COMPLETE_RULES_SQL}))
"""

POLICY_HASH_SQL = """
SELECT proyecto, dataset, tabla, policy_name, sha256(proyecto || '|' || dataset || '|' || usuario || '|' || condiciones) AS hash_id
FROM policy_catalog
"""

POLICY_NAME_COLLISIONS_SQL = f"""
SELECT proyecto, dataset, tabla, policy_name, count(DISTINCT usuario) AS ngrantees, list_sort(list(DISTINCT usuario)) AS grantees
FROM ({COMPILED_POLICIES_SQL}) GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT usuario) >= 2
"""

GRANTEE_SPELLING_MERGES_SQL = f"""
SELECT Proyecto AS proyecto, Dataset AS dataset, Tabla AS tabla, g_usuario AS usuario,
       list_sort(list(DISTINCT Usuario)) AS spellings, count(*) AS nrows
FROM ({COMPLETE_RULES_SQL}) GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT Usuario) >= 2
"""

RULES_DUPLICATE_ROWS_SQL = f"""
SELECT min(rule_seq) AS first_seq, count(*) AS copies,
       Proyecto, Dataset, Tabla, Usuario, Dimension_1, Condicion_1, Dimension_2, Condicion_2
FROM ({LATEST_RULES_SQL})
GROUP BY Proyecto, Dataset, Tabla, Usuario, Dimension_1, Condicion_1, Dimension_2, Condicion_2
HAVING count(*) >= 2
"""

RULE_VERSION_DIFF_SQL = """
SELECT Proyecto, Dataset, Tabla, Usuario, Dimension_1, Condicion_1, Dimension_2, Condicion_2,
       CASE WHEN b > a THEN 'added' ELSE 'removed' END AS change, abs(b - a) AS n
FROM (
  SELECT Proyecto, Dataset, Tabla, Usuario, Dimension_1, Condicion_1, Dimension_2, Condicion_2,
         sum(CASE WHEN version = 1 THEN 1 ELSE 0 END) AS a, sum(CASE WHEN version = 2 THEN 1 ELSE 0 END) AS b
  FROM access_rules WHERE version IN (1, 2)
  GROUP BY Proyecto, Dataset, Tabla, Usuario, Dimension_1, Condicion_1, Dimension_2, Condicion_2
) WHERE a <> b
"""

TABLE_ACCESS_SUMMARY_SQL = f"""
SELECT proyecto, dataset, tabla, count(*) AS grantees, sum(clauses) AS clauses, max(chars) AS longest
FROM ({COMPILED_POLICIES_SQL}) GROUP BY 1, 2, 3
"""

WIDEST_POLICIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY clauses DESC, chars DESC, proyecto, dataset, tabla, usuario) AS INTEGER) AS rank,
       proyecto, dataset, tabla, usuario, clauses, chars
FROM ({COMPILED_POLICIES_SQL})
ORDER BY rank LIMIT 20
"""

USER_ACCESS_SUMMARY_SQL = """
SELECT usuario, count(*) AS policies, count(DISTINCT (proyecto, dataset, tabla)) AS tables,
       count(DISTINCT proyecto) AS projects, max(last_modified_time) AS last_change
FROM policy_catalog GROUP BY usuario
"""

# Table keys the latest rule version names (three parts filled).
NAMED_TABLES_SQL = f"""
SELECT DISTINCT Proyecto AS proyecto, Dataset AS dataset, Tabla AS tabla FROM ({LATEST_RULES_SQL})
WHERE Proyecto IS NOT NULL AND Proyecto <> '' AND Dataset IS NOT NULL AND Dataset <> '' AND Tabla IS NOT NULL AND Tabla <> ''
"""

ORPHAN_POLICIES_SQL = f"""
SELECT c.proyecto, c.dataset, c.tabla, c.usuario, c.policy_name, c.last_modified_time
FROM policy_catalog c
WHERE starts_with(c.policy_name, 'rls_')
  AND NOT EXISTS (SELECT 1 FROM ({NAMED_TABLES_SQL}) n WHERE n.proyecto = c.proyecto AND n.dataset = c.dataset AND n.tabla = c.tabla)
"""

POLICY_LIST_SQL = """
SELECT policy_name, usuario, condiciones FROM policy_catalog
WHERE proyecto = 'core-finanzas-prod' AND dataset = 'contabilidad' AND tabla = 'ledger_entries'
"""

POLICY_REVOKE_SQL = f"""
SELECT CASE WHEN EXISTS (SELECT 1 FROM ({NAMED_TABLES_SQL}) n WHERE n.proyecto = c.proyecto AND n.dataset = c.dataset AND n.tabla = c.tabla)
            THEN 'revoke' ELSE 'keep' END AS action,
       c.proyecto, c.dataset, c.tabla, c.usuario, c.policy_name, c.condiciones
FROM policy_catalog c
"""

SYNC_DRY_RUN_SQL = f"""
SELECT 'drop' AS action, proyecto, dataset, tabla, usuario, policy_name, condiciones
FROM ({POLICY_REVOKE_SQL}) WHERE action = 'revoke'
UNION ALL
SELECT 'create' AS action, proyecto, dataset, tabla, usuario, policy_name, condiciones FROM ({COMPILED_POLICIES_SQL})
"""

RULES_VS_CATALOG_DRIFT_SQL = f"""
SELECT coalesce(o.proyecto, n.proyecto) AS proyecto, coalesce(o.dataset, n.dataset) AS dataset,
       coalesce(o.tabla, n.tabla) AS tabla, coalesce(o.usuario, n.usuario) AS usuario,
       CASE WHEN o.condiciones IS NULL THEN 'add' WHEN n.condiciones IS NULL THEN 'remove'
            WHEN o.condiciones <> n.condiciones THEN 'change' ELSE 'keep' END AS change,
       o.condiciones AS old_condiciones, n.condiciones AS new_condiciones
FROM (SELECT * FROM ({POLICY_REVOKE_SQL}) WHERE action = 'revoke') o
FULL OUTER JOIN ({COMPILED_POLICIES_SQL}) n
  ON o.proyecto = n.proyecto AND o.dataset = n.dataset AND o.tabla = n.tabla AND o.usuario = n.usuario
"""

# Python list text of an atom, quoted as the older fingerprint quotes it.
_QUOTED_ATOM_SQL = """CASE WHEN contains(replace({a}, '\\', '\\\\'), '''') AND NOT contains({a}, '"')
      THEN '"' || replace({a}, '\\', '\\\\') || '"'
      ELSE '''' || replace(replace({a}, '\\', '\\\\'), '''', '\\''') || '''' END"""

POLICY_HASH_LAST_ROW_SQL = f"""
WITH c AS ({EXISTING_CLAUSES_SQL}),
g AS (SELECT Proyecto, Dataset, Tabla, g_usuario, max(rule_seq) AS last_seq
      FROM c GROUP BY 1, 2, 3, 4 HAVING count(clause) > 0),
l AS (
  SELECT g.Proyecto AS proyecto, g.Dataset AS dataset, g.Tabla AS tabla, g.g_usuario AS usuario,
         CASE WHEN c.Dimension_1 IS NOT NULL AND c.Condicion_1 IS NOT NULL THEN c.Dimension_1 || ' ' || c.Condicion_1 END AS a1,
         CASE WHEN c.Dimension_2 IS NOT NULL AND c.Condicion_2 IS NOT NULL THEN c.Dimension_2 || ' ' || c.Condicion_2 END AS a2
  FROM g JOIN c ON c.rule_seq = g.last_seq)
SELECT proyecto, dataset, tabla, usuario,
       sha256(proyecto || '|' || dataset || '|' || usuario || '|' || '[' ||
              concat_ws(', ', {_QUOTED_ATOM_SQL.format(a="a1")}, {_QUOTED_ATOM_SQL.format(a="a2")}) || ']') AS hash_id
FROM l
"""

POLICY_INSTALL_SQL = f"""
SELECT k.proyecto, k.dataset, k.tabla, k.usuario, k.policy_name, k.condiciones
FROM ({POLICY_REVOKE_SQL}) k
WHERE k.action = 'keep' AND NOT EXISTS (
  SELECT 1 FROM ({COMPILED_POLICIES_SQL}) n
  WHERE n.proyecto = k.proyecto AND n.dataset = k.dataset AND n.tabla = k.tabla AND n.usuario = k.usuario)
UNION ALL
SELECT proyecto, dataset, tabla, usuario, policy_name, condiciones FROM ({COMPILED_POLICIES_SQL})
"""

POLICY_STATEMENTS_SQL = f"""
WITH n AS ({COMPILED_POLICIES_SQL})
SELECT 'drop' AS kind, proyecto, dataset, tabla, policy_name,
       'DROP ROW ACCESS POLICY `' || policy_name || '` ON `' || proyecto || '.' || dataset || '.' || tabla || '`;' AS statement
FROM ({POLICY_REVOKE_SQL}) WHERE action = 'revoke'
UNION ALL
SELECT 'create', proyecto, dataset, tabla, policy_name,
       'CREATE OR REPLACE ROW ACCESS POLICY ' || policy_name || ' ON `' || proyecto || '.' || dataset || '.' || tabla
       || '` GRANT TO (''' || usuario || ''') FILTER USING (' || condiciones || ');'
FROM n c
WHERE (SELECT count(*) FROM n d WHERE d.proyecto = c.proyecto AND d.dataset = c.dataset
       AND d.tabla = c.tabla AND d.policy_name = c.policy_name) = 1
"""

RULE_ISSUES_SQL = f"""
WITH k AS (
  SELECT r.*,
    (r.Proyecto IS NOT NULL AND r.Proyecto <> '' AND r.Dataset IS NOT NULL AND r.Dataset <> ''
     AND r.Tabla IS NOT NULL AND r.Tabla <> '' AND r.Usuario IS NOT NULL AND r.Usuario <> '') AS complete,
    EXISTS (SELECT 1 FROM target_tables t WHERE t.proyecto = r.Proyecto AND t.dataset = r.Dataset AND t.tabla = r.Tabla) AS ex,
    ((r.Dimension_1 IS NULL) <> (r.Condicion_1 IS NULL)) OR ((r.Dimension_2 IS NULL) <> (r.Condicion_2 IS NULL)) AS half,
    (r.Dimension_1 IS NOT NULL AND r.Condicion_1 IS NOT NULL) OR (r.Dimension_2 IS NOT NULL AND r.Condicion_2 IS NOT NULL) AS full_pair,
    CASE WHEN starts_with(r.Usuario, 'user:') THEN r.Usuario ELSE 'user:' || r.Usuario END AS g
  FROM ({LATEST_RULES_SQL}) r),
n AS (SELECT k.*, regexp_replace('rls_' || Proyecto || '_' || Dataset || '_' || Tabla || '_' || g, '[^a-zA-Z0-9_]', '_', 'g') AS pname FROM k),
shared AS (SELECT Proyecto, Dataset, Tabla, pname FROM n WHERE complete AND ex
           GROUP BY Proyecto, Dataset, Tabla, pname HAVING count(DISTINCT g) > 1)
SELECT rule_seq, 'incomplete_key' AS issue FROM n WHERE NOT complete
UNION ALL SELECT rule_seq, 'missing_table' FROM n WHERE complete AND NOT ex
UNION ALL SELECT rule_seq, 'half_pair' FROM n WHERE half
UNION ALL SELECT rule_seq, 'no_atoms' FROM n WHERE complete AND NOT full_pair
UNION ALL SELECT rule_seq, 'name_collision' FROM n WHERE complete AND ex AND EXISTS (
  SELECT 1 FROM shared s WHERE s.Proyecto = n.Proyecto AND s.Dataset = n.Dataset AND s.Tabla = n.Tabla AND s.pname = n.pname)
"""

POLICY_COMPILE_RAW_GROUPING_SQL = f"""
SELECT proyecto, dataset, tabla, raw_usuario AS Usuario, usuario,
  regexp_replace('rls_' || proyecto || '_' || dataset || '_' || tabla || '_' || usuario, '[^a-zA-Z0-9_]', '_', 'g') AS policy_name,
  condiciones, sha256(proyecto || '|' || dataset || '|' || usuario || '|' || condiciones) AS hash_id
FROM (
  SELECT Proyecto AS proyecto, Dataset AS dataset, Tabla AS tabla, Usuario AS raw_usuario, g_usuario AS usuario,
         string_agg(clause, ' OR ' ORDER BY rule_seq) AS condiciones
  FROM ({EXISTING_CLAUSES_SQL}) c
  GROUP BY 1, 2, 3, 4, 5
) p
WHERE condiciones IS NOT NULL
"""
