"""Reference SQL for the jobs whose result plain SQL can state.

Each statement runs on DuckDB (or Spark SQL) over the input tables registered
as views under their own names, and returns the same rows as the job of the
same key. The tests compare every job with its statement.
"""

from __future__ import annotations

from civicstat.functions.hashing import poisson1_thresholds

RUNOFF = "NR_TURNO = 2 AND NR_VOTAVEL IN (13, 22)"

# Output timestamps as plain UTC timestamps, the form Spark returns them in.
VOTES_OUT = "* REPLACE (CAST(DT_GERACAO AS TIMESTAMP) AS DT_GERACAO)"
PRECINCTS_OUT = "* REPLACE (CAST(atualizado_em AS TIMESTAMP) AS atualizado_em)"

MONEY = "CAST(coalesce(sum(CAST(valor_parcela AS DECIMAL(18,2))), 0) AS DOUBLE)"

# Pearson r that is null for fewer than two pairs or a constant side.
def _r(x: str, y: str) -> str:
    return (f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


STATE_TOTALS = f"SELECT uf, {MONEY} AS valor_parcela FROM benefit_payments GROUP BY uf"

RUNOFF_TOTALS = (f"SELECT SG_UF, NM_VOTAVEL, CAST(coalesce(sum(QT_VOTOS), 0) AS BIGINT) AS QT_VOTOS "
                 f"FROM vote_tallies WHERE {RUNOFF} GROUP BY SG_UF, NM_VOTAVEL")

JOINED = (f"SELECT v.SG_UF, v.NM_VOTAVEL, v.QT_VOTOS, b.valor_parcela "
          f"FROM ({RUNOFF_TOTALS}) v JOIN ({STATE_TOTALS}) b ON v.SG_UF = b.uf")

CURRENT_VOTES = """
SELECT DISTINCT t.* FROM vote_tallies t
JOIN (SELECT CD_MUNICIPIO, NR_ZONA, NR_SECAO, NR_TURNO, max(DT_GERACAO) AS m
      FROM vote_tallies GROUP BY ALL) l
  ON t.CD_MUNICIPIO = l.CD_MUNICIPIO AND t.NR_ZONA = l.NR_ZONA AND t.NR_SECAO = l.NR_SECAO
 AND t.NR_TURNO = l.NR_TURNO AND t.DT_GERACAO = l.m
"""

TOTALS_T0 = """
SELECT cisp, CAST(coalesce(sum(roubo_veiculo), 0) AS BIGINT) AS x,
       CAST(coalesce(sum(recuperacao_veiculos), 0) AS BIGINT) AS y
FROM precinct_monthly WHERE cisp IS NOT NULL GROUP BY cisp
"""

T1 = f"""
SELECT * FROM ({TOTALS_T0}) t0
WHERE x < (SELECT quantile_cont(CAST(x AS DOUBLE), 0.95) FROM ({TOTALS_T0}) q)
"""

T = f"""
SELECT * FROM ({T1}) t1
WHERE y < (SELECT quantile_cont(CAST(y AS DOUBLE), 0.99) FROM ({T1}) q)
"""

SPLIT = f"""
SELECT cisp, x, y,
       row_number() OVER (ORDER BY md5('42:' || CAST(cisp AS VARCHAR)), cisp) - 1
         < CAST(ceil(count(*) OVER () / 5.0) AS BIGINT) AS is_test
FROM ({T}) t
"""

SCALER = f"""
SELECT CAST(count(*) AS BIGINT) AS n_train, avg(CAST(x AS DOUBLE)) AS mean,
       CASE WHEN stddev_pop(CAST(x AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST(x AS DOUBLE)) END AS scale
FROM ({SPLIT}) s WHERE NOT is_test
"""

Z = f"""
SELECT s.cisp, s.is_test, s.x, s.y, (s.x - c.mean) / c.scale AS z, c.mean, c.scale
FROM ({SPLIT}) s, ({SCALER}) c
"""

MODEL = f"""
SELECT coalesce(regr_slope(y, z), 0) AS slope_scaled,
       avg(y) - coalesce(regr_slope(y, z), 0) * avg(z) AS intercept_scaled,
       any_value(mean) AS mean, any_value(scale) AS scale
FROM ({Z}) z WHERE NOT is_test
"""

PRED = f"""
SELECT z.cisp, z.x, z.y, m.intercept_scaled + m.slope_scaled * z.z AS prediction
FROM ({Z}) z, ({MODEL}) m WHERE z.is_test
"""


PRECINCT_OTHER = ("mes_ano", "aisp", "risp", "munic", "mcirc", "regiao", "hom_doloso", "roubo_transeunte",
                  "roubo_veiculo", "roubo_carga", "furto_veiculos", "recuperacao_veiculos",
                  "registro_ocorrencias", "fase")

# Latest publication per precinct-month; ties broken by the remaining columns, greatest first.
CURRENT_PRECINCTS = f"""
SELECT * FROM precinct_monthly WHERE cisp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cisp, ano, mes ORDER BY atualizado_em DESC NULLS LAST,
        {", ".join(c + " DESC NULLS LAST" for c in PRECINCT_OTHER)}) = 1
"""

VOTE_SHARES = f"""
SELECT NR_TURNO, SG_UF, NR_VOTAVEL, votes,
       CASE WHEN sum(votes) OVER (PARTITION BY NR_TURNO, SG_UF) <> 0
            THEN votes / sum(votes) OVER (PARTITION BY NR_TURNO, SG_UF) END AS share
FROM (SELECT NR_TURNO, SG_UF, NR_VOTAVEL, CAST(coalesce(sum(QT_VOTOS), 0) AS BIGINT) AS votes
      FROM ({CURRENT_VOTES}) c WHERE NR_VOTAVEL NOT IN (95, 96) GROUP BY ALL) t
"""

R2 = f"""
SELECT CAST(count(*) AS BIGINT) AS n_test,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(y) * count(*) = 0 THEN CASE WHEN sum((y - prediction) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - prediction) ^ 2) / (var_pop(y) * count(*)) END AS r2
FROM ({PRED}) p
"""

MEASURES = ("hom_doloso", "roubo_transeunte", "roubo_veiculo", "roubo_carga", "furto_veiculos",
            "recuperacao_veiculos", "registro_ocorrencias")

MEASURE_TOTALS = ("SELECT cisp, " + ", ".join(f"coalesce(sum({m}), 0) AS {m}" for m in MEASURES) +
                  " FROM precinct_monthly WHERE cisp IS NOT NULL GROUP BY cisp")


def _matrix() -> str:
    parts = []
    for a in MEASURES:
        for b in MEASURES:
            if a != b:
                parts.append(f"SELECT '{a}' AS a, '{b}' AS b, CAST(count(*) AS BIGINT) AS n, {_r(a, b)} AS r "
                             f"FROM ({MEASURE_TOTALS}) t")
    return " UNION ALL ".join(parts)


TRIMMED_SUMMARY = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({TOTALS_T0}) a) AS n_totals,
       (SELECT quantile_cont(CAST(x AS DOUBLE), 0.95) FROM ({TOTALS_T0}) a) AS cut_x,
       (SELECT CAST(count(*) AS BIGINT) FROM ({T1}) a) AS n_first_cut,
       (SELECT quantile_cont(CAST(y AS DOUBLE), 0.99) FROM ({T1}) a) AS cut_y,
       (SELECT CAST(count(*) AS BIGINT) FROM ({T}) a) AS n_trimmed,
       (SELECT {_r('x', 'y')} FROM ({T}) a) AS r,
       r2.n_test, m.mean, m.scale, m.slope_scaled, m.intercept_scaled,
       m.slope_scaled / m.scale AS slope, m.intercept_scaled - m.slope_scaled * m.mean / m.scale AS intercept,
       r2.r2 AS r2_test,
       m.intercept_scaled + m.slope_scaled * (400000 - m.mean) / m.scale AS pred_400000,
       m.intercept_scaled + m.slope_scaled * (500000 - m.mean) / m.scale AS pred_500000,
       m.intercept_scaled + m.slope_scaled * (600000 - m.mean) / m.scale AS pred_600000
FROM ({MODEL}) m, ({R2}) r2
"""


def _poisson_weight(h: str) -> str:
    """SQL CASE giving the Poisson(1) bootstrap weight of a 32-bit hash value."""
    cases = " ".join(f"WHEN {h} < {t} THEN {w}" for w, t in enumerate(poisson1_thresholds()))
    return f"CASE {cases} ELSE {len(poisson1_thresholds())} END"


KFOLD = f"""
WITH p AS (SELECT cisp, x, y,
                  (row_number() OVER (ORDER BY md5('42:' || CAST(cisp AS VARCHAR)), cisp) - 1) % 5 AS fold
           FROM ({T}) t),
k AS (SELECT range AS k FROM range(5)),
tr AS (SELECT k.k, p.x, p.y FROM k JOIN p ON p.fold <> k.k),
sc AS (SELECT k, avg(CAST(x AS DOUBLE)) AS mean,
              CASE WHEN stddev_pop(CAST(x AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST(x AS DOUBLE)) END AS scale
       FROM tr GROUP BY k),
z AS (SELECT tr.k, (tr.x - sc.mean) / sc.scale AS z, tr.y FROM tr JOIN sc USING (k)),
m AS (SELECT k, coalesce(regr_slope(y, z), 0) AS slope,
             avg(y) - coalesce(regr_slope(y, z), 0) * avg(z) AS intercept FROM z GROUP BY k),
te AS (SELECT p.fold AS k, p.y, m.intercept + m.slope * (p.x - sc.mean) / sc.scale AS pred
       FROM p JOIN m ON m.k = p.fold JOIN sc ON sc.k = p.fold)
SELECT CAST(k.k AS BIGINT) AS fold, CAST(count(te.y) AS BIGINT) AS n_test,
       CASE WHEN count(te.y) < 2 THEN NULL
            WHEN var_pop(te.y) * count(te.y) = 0 THEN CASE WHEN sum((te.y - te.pred) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((te.y - te.pred) ^ 2) / (var_pop(te.y) * count(te.y)) END AS r2
FROM k LEFT JOIN te USING (k) GROUP BY k.k
"""

# Weighted sums per bootstrap replicate over the trimmed totals, with the exact centred moments.
REPLICATES = f"""
SELECT b, sum(w) AS W, sum(w * x) AS Sx, sum(w * y) AS Sy,
       CAST(sum(w) AS HUGEINT) * sum(w * x * x) - CAST(sum(w * x) AS HUGEINT) * sum(w * x) AS Cxx,
       CAST(sum(w) AS HUGEINT) * sum(w * x * y) - CAST(sum(w * x) AS HUGEINT) * sum(w * y) AS Cxy,
       CAST(sum(w) AS HUGEINT) * sum(w * y * y) - CAST(sum(w * y) AS HUGEINT) * sum(w * y) AS Cyy
FROM (SELECT r.range AS b, t.x, t.y,
             {_poisson_weight("CAST('0x' || substr(md5('42:' || r.range || ':' || t.cisp), 1, 8) AS BIGINT)")} AS w
      FROM range(1000) r, ({T}) t) e
WHERE w > 0 GROUP BY b
"""

BOOTSTRAP_INTERVAL = f"""
SELECT (SELECT {_r('x', 'y')} FROM ({T}) t) AS r, CAST(count(*) AS BIGINT) AS replicates,
       quantile_cont(rb, 0.025) AS lower, quantile_cont(rb, 0.975) AS upper
FROM (SELECT CAST(Cxy AS DOUBLE) / sqrt(CAST(Cxx AS DOUBLE) * CAST(Cyy AS DOUBLE)) AS rb
      FROM ({REPLICATES}) m WHERE Cxx > 0 AND Cyy > 0) s
"""

TREND_BAND = f"""
WITH lines AS (SELECT b, CAST(Cxy AS DOUBLE) / CAST(Cxx AS DOUBLE) AS slope,
                      (Sy - CAST(Cxy AS DOUBLE) / CAST(Cxx AS DOUBLE) * Sx) / W AS intercept
               FROM ({REPLICATES}) m WHERE Cxx > 0),
grid AS (SELECT CAST(g.range AS BIGINT) AS g, lo + g.range * (hi - lo) / 99 AS x_g
         FROM (SELECT CAST(min(x) AS DOUBLE) AS lo, CAST(max(x) AS DOUBLE) AS hi FROM ({T}) t) e, range(100) g)
SELECT grid.g, grid.x_g, quantile_cont(intercept + slope * grid.x_g, 0.025) AS lower,
       quantile_cont(intercept + slope * grid.x_g, 0.975) AS upper
FROM grid, lines GROUP BY grid.g, grid.x_g
"""

def _monthly(measure: str) -> str:
    return f"""
    SELECT cisp, ano, mes, '{measure}' AS measure, max({measure}) AS value
    FROM (SELECT *, rank() OVER (PARTITION BY cisp, ano, mes ORDER BY atualizado_em DESC) AS age
          FROM precinct_monthly WHERE cisp IS NOT NULL) p
    WHERE age = 1 GROUP BY cisp, ano, mes HAVING max({measure}) IS NOT NULL"""


PRECINCT_OUTLIERS = f"""
WITH counts AS ({_monthly('roubo_veiculo')} UNION ALL {_monthly('recuperacao_veiculos')}),
near AS (SELECT a.cisp, a.ano, a.mes, a.measure, a.value, list(b.value) AS near, median(b.value) AS m
         FROM counts a JOIN counts b ON a.cisp = b.cisp AND a.measure = b.measure
          AND abs(12 * (a.ano - b.ano) + a.mes - b.mes) <= 6
         GROUP BY ALL),
spread AS (SELECT *, list_median([abs(v - m) for v in near]) AS d FROM near),
first_cut AS (SELECT cisp FROM ({TOTALS_T0}) t WHERE cisp NOT IN (SELECT cisp FROM ({T1}) k)),
second_cut AS (SELECT cisp FROM ({T1}) t
               WHERE y >= (SELECT quantile_cont(CAST(y AS DOUBLE), 0.99) FROM ({T1}) q))
SELECT cisp, ano, mes, measure, value, m AS rolling_median, value - m AS deviation,
       CASE WHEN cisp IN (SELECT cisp FROM first_cut) THEN 'first'
            WHEN cisp IN (SELECT cisp FROM second_cut) THEN 'second' END AS removed_by
FROM spread WHERE len(near) >= 7 AND abs(value - m) > 3 * greatest(1, 1.4826 * d)"""

def _plain(text: str) -> str:
    """Text without accents, in upper case, with single spaces and none at the ends."""
    return f"trim(regexp_replace(upper(strip_accents({text})), '\\s+', ' ', 'g'))"


NAME_MATCHES = f"""
WITH written AS (
  SELECT *, {_plain('state')} AS s, {_plain('name')} AS n FROM (
    SELECT 'payments' AS source, uf AS state, nome_municipio AS name, count(*) AS rows FROM benefit_payments GROUP BY ALL
    UNION ALL SELECT 'votes', SG_UF, NM_MUNICIPIO, count(*) FROM vote_tallies GROUP BY ALL)
  WHERE state IS NOT NULL AND name IS NOT NULL),
pairs AS (
  SELECT w.s, w.n, levenshtein(w.n, {_plain('nm_municipio')}) AS distance, cd_municipio
  FROM (SELECT DISTINCT s, n FROM written) w JOIN municipalities ON {_plain('sg_uf')} = w.s),
best AS (SELECT s, n, min(distance) AS distance FROM pairs WHERE distance <= 2 GROUP BY ALL),
found AS (SELECT s, n, distance, count(*) AS matches, CASE WHEN count(*) = 1 THEN min(cd_municipio) END AS cd_municipio
          FROM best JOIN pairs USING (s, n, distance) GROUP BY ALL)
SELECT source, state, name, rows, distance, coalesce(matches, 0) AS matches, cd_municipio
FROM written LEFT JOIN found USING (s, n)
"""

# A month is in a spell if the one before it is covered; spells are numbered by their first months.
PAYMENT_SPELLS = """
WITH months AS (
  SELECT nis_favorecido AS nis, mes_referencia AS name, CAST(mes_referencia[:4] AS BIGINT) * 12 + CAST(mes_referencia[5:] AS BIGINT) AS m,
         coalesce(sum(CAST(valor_parcela AS DECIMAL(18,2))), 0) AS total
  FROM benefit_payments WHERE regexp_full_match(mes_referencia, '[0-9]{4}(0[1-9]|1[0-2])') GROUP BY ALL),
starts AS (SELECT *, m - lag(m) OVER (PARTITION BY nis ORDER BY m) - 1 AS gap FROM months),
numbered AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > 0) OVER (PARTITION BY nis ORDER BY m) AS spell FROM starts)
SELECT nis AS nis_favorecido, min(name) AS first_month, max(name) AS last_month, count(*) AS months,
       CAST(sum(total) AS DOUBLE) AS total, nullif(max(coalesce(gap, 0)), 0) AS gap_before
FROM numbered GROUP BY nis, spell
"""

PAYMENT_GINI = """
WITH totals AS (SELECT uf, nis_favorecido, CAST(sum(CAST(valor_parcela AS DECIMAL(18,2))) * 100 AS HUGEINT) AS v FROM benefit_payments GROUP BY ALL),
sizes AS (SELECT uf, count(v) AS n, sum(v) AS total FROM totals GROUP BY uf),
pairs AS (SELECT a.uf, sum(abs(a.v - b.v)) AS apart FROM totals a JOIN totals b ON a.uf IS NOT DISTINCT FROM b.uf GROUP BY a.uf)
SELECT s.uf, n AS beneficiaries, CASE WHEN n > 0 THEN total / 100.0 / n END AS mean_total,
       CASE WHEN total > 0 THEN CAST(apart AS DOUBLE) / (2.0 * n * total) END AS gini
FROM sizes s LEFT JOIN pairs p ON s.uf IS NOT DISTINCT FROM p.uf
"""

_PLACE_COLUMNS = ("sg_uf", "CD_MUNICIPIO", "NR_ZONA", "NR_SECAO")


def _results_at(level: str, depth: int) -> str:
    """Results of the places that the first ``depth`` columns name."""
    own = "".join(f", {c}" for c in _PLACE_COLUMNS[:depth])
    columns = ", ".join(c if k < depth else f"NULL AS {c}" for k, c in enumerate(_PLACE_COLUMNS))
    same = " AND ".join(["v.NR_TURNO = p.NR_TURNO", *(f"v.{c} IS NOT DISTINCT FROM p.{c}" for c in _PLACE_COLUMNS[:depth])])
    return f"""
SELECT '{level}' AS level, v.*, p.sections,
       CASE WHEN NR_VOTAVEL NOT IN (95, 96) AND p.valid <> 0 THEN v.votes / p.valid END AS share
FROM (SELECT NR_TURNO, {columns}, NR_VOTAVEL, CAST(coalesce(sum(QT_VOTOS), 0) AS BIGINT) AS votes FROM located
      GROUP BY NR_TURNO, NR_VOTAVEL{own}) v
JOIN (SELECT NR_TURNO{own}, count(DISTINCT (CD_MUNICIPIO, NR_ZONA, NR_SECAO)) AS sections,
             coalesce(sum(QT_VOTOS) FILTER (NR_VOTAVEL NOT IN (95, 96)), 0) AS valid FROM located GROUP BY NR_TURNO{own}) p ON {same}"""


RESULTS_ALL_LEVELS = (f"WITH located AS (SELECT c.* EXCLUDE (SG_UF), m.sg_uf FROM ({CURRENT_VOTES}) c LEFT JOIN municipalities m ON c.CD_MUNICIPIO = m.cd_municipio)"
                      + " UNION ALL ".join(_results_at(*at) for at in (("nation", 0), ("state", 1), ("municipality", 2), ("zone", 3), ("section", 4))))

COUNTS_AS_KNOWN = """
WITH rows AS (SELECT *, last_day(CAST(atualizado_em AS TIMESTAMP)) AS published FROM precinct_monthly WHERE cisp IS NOT NULL),
ends AS (SELECT last_day(CAST(m AS DATE)) AS known_on FROM range(
           (SELECT CAST(date_trunc('month', min(published)) AS TIMESTAMP) FROM rows), (SELECT CAST(max(published) AS TIMESTAMP) FROM rows),
           INTERVAL 1 MONTH) r(m)),
known AS (SELECT r.*, e.known_on, max(atualizado_em) OVER (PARTITION BY cisp, ano, mes, e.known_on) AS latest
          FROM rows r JOIN ends e ON r.published <= e.known_on),
counts AS (SELECT cisp, ano, mes, known_on, max(CASE WHEN fase = 2 THEN 1 ELSE 0 END) AS preliminary, max(roubo_veiculo) AS x,
                  max(recuperacao_veiculos) AS y FROM known WHERE atualizado_em = latest GROUP BY ALL)
SELECT ano, mes, known_on, count(*) AS precincts, CAST(sum(preliminary) AS BIGINT) AS preliminary,
       CAST(coalesce(sum(x), 0) AS BIGINT) AS roubo_veiculo, CAST(coalesce(sum(y), 0) AS BIGINT) AS recuperacao_veiculos
FROM counts GROUP BY ALL
"""


PAYMENT_CHANGE = f"""
WITH shares AS (
  SELECT CD_MUNICIPIO AS cd_municipio, coalesce(sum(QT_VOTOS) FILTER (NR_VOTAVEL = 13), 0) / sum(QT_VOTOS) AS s
  FROM ({CURRENT_VOTES}) c WHERE NR_TURNO = 1 AND NR_VOTAVEL NOT IN (95, 96) GROUP BY 1 HAVING sum(QT_VOTOS) > 0),
used AS (SELECT s.*, populacao FROM shares s JOIN municipalities USING (cd_municipio) JOIN municipality_population USING (cd_municipio)
         WHERE populacao > 0),
paid AS (SELECT codigo_municipio_siafi AS cd_municipio, mes_competencia, {MONEY} AS total FROM benefit_payments GROUP BY ALL),
months AS (SELECT DISTINCT mes_competencia FROM benefit_payments),
p AS (SELECT u.*, m.mes_competencia, coalesce(total, 0) / populacao AS p
      FROM used u CROSS JOIN months m LEFT JOIN paid USING (cd_municipio, mes_competencia)),
d AS (SELECT a.mes_competencia, a.s, a.p - b.p AS d FROM p a JOIN p b USING (cd_municipio)
      WHERE b.mes_competencia = (SELECT min(mes_competencia) FROM months) AND a.mes_competencia > b.mes_competencia)
SELECT mes_competencia, count(*) AS n, avg(d) AS mean_change, regr_slope(d, s) AS slope,
       CASE WHEN count(*) > 2 THEN sqrt((regr_syy(d, s) - regr_slope(d, s) * regr_sxy(d, s)) / (count(*) - 2) / regr_sxx(d, s)) END AS std_error
FROM d GROUP BY mes_competencia
"""

QUERIES: dict[str, str] = {
    "sum_by_key": STATE_TOTALS,
    "sum_by_keys": RUNOFF_TOTALS,
    "join_inner": JOINED,
    "pearson_by_group": f"""
        SELECT NM_VOTAVEL, CAST(count(*) AS BIGINT) AS n, {_r('QT_VOTOS', 'valor_parcela')} AS r
        FROM ({JOINED}) j GROUP BY NM_VOTAVEL""",
    "regional_correlation_study": f"""
        SELECT NM_VOTAVEL AS grp, CAST(count(*) AS BIGINT) AS n, {_r('QT_VOTOS', 'valor_parcela')} AS r
        FROM ({JOINED}) j GROUP BY NM_VOTAVEL""",
    "rank_totals": f"""
        SELECT CAST(row_number() OVER (ORDER BY valor_parcela DESC NULLS FIRST, uf ASC NULLS FIRST) AS BIGINT)
               AS position, uf, valor_parcela FROM ({STATE_TOTALS}) s""",
    "rank_within_group": f"""
        SELECT NM_VOTAVEL, CAST(row_number() OVER (PARTITION BY NM_VOTAVEL
               ORDER BY QT_VOTOS DESC NULLS FIRST, SG_UF ASC) AS BIGINT) AS position, SG_UF, QT_VOTOS
        FROM ({JOINED}) j""",
    "encode_categorical": """
        SELECT value, CAST(row_number() OVER (ORDER BY CAST(value AS BLOB)) - 1 AS BIGINT) AS code
        FROM (SELECT SG_UF AS value FROM vote_tallies UNION SELECT uf FROM benefit_payments) v
        WHERE value IS NOT NULL""",
    "select_columns": "SELECT SG_UF, NM_VOTAVEL, QT_VOTOS FROM vote_tallies",
    "filter_equals": f"SELECT {VOTES_OUT} FROM vote_tallies WHERE NR_TURNO = 2",
    "filter_in": f"SELECT {VOTES_OUT} FROM vote_tallies WHERE NR_VOTAVEL IN (13, 22)",
    "filter_conjunction": f"SELECT {VOTES_OUT} FROM vote_tallies WHERE {RUNOFF}",
    "distinct_values": f"SELECT DISTINCT NM_VOTAVEL FROM vote_tallies WHERE {RUNOFF}",
    "dedupe_vote_tallies": f"SELECT {VOTES_OUT} FROM ({CURRENT_VOTES}) c",
    "vote_share_by_state": VOTE_SHARES,
    "votes_by_municipality": f"""
        SELECT NR_TURNO, CD_MUNICIPIO, NR_VOTAVEL, CAST(coalesce(sum(QT_VOTOS), 0) AS BIGINT) AS votes,
               CAST(count(DISTINCT (NR_ZONA, NR_SECAO)) AS BIGINT) AS sections
        FROM ({CURRENT_VOTES}) c GROUP BY ALL""",
    "national_results": f"""
        SELECT t.NR_TURNO, t.NR_VOTAVEL,
               CASE t.NR_VOTAVEL WHEN 95 THEN 'VOTO BRANCO' WHEN 96 THEN 'VOTO NULO' ELSE k.NM_VOTAVEL END
                 AS NM_VOTAVEL,
               t.votes,
               CASE WHEN t.NR_VOTAVEL NOT IN (95, 96) THEN t.votes /
                    sum(CASE WHEN t.NR_VOTAVEL NOT IN (95, 96) THEN t.votes END) OVER (PARTITION BY t.NR_TURNO)
               END AS share
        FROM (SELECT NR_TURNO, NR_VOTAVEL, CAST(coalesce(sum(QT_VOTOS), 0) AS BIGINT) AS votes
              FROM ({CURRENT_VOTES}) c GROUP BY ALL) t
        LEFT JOIN candidates k ON k.NR_VOTAVEL = t.NR_VOTAVEL""",
    "candidate_name_variants": """
        SELECT v.NR_VOTAVEL, v.NM_VOTAVEL, v.rows, coalesce(v.NM_VOTAVEL = k.NM_VOTAVEL, false) AS registered
        FROM (SELECT NR_VOTAVEL, NM_VOTAVEL, CAST(count(*) AS BIGINT) AS rows FROM vote_tallies GROUP BY ALL) v
        LEFT JOIN candidates k ON k.NR_VOTAVEL = v.NR_VOTAVEL""",
    "scan_parquet": "SELECT * FROM benefit_payments",
    "benefit_by_municipality": f"""
        SELECT codigo_municipio_siafi, {MONEY} AS total, CAST(count(*) AS BIGINT) AS payments,
               CAST(count(DISTINCT nis_favorecido) AS BIGINT) AS beneficiaries
        FROM benefit_payments GROUP BY codigo_municipio_siafi""",
    "benefit_monthly_totals": f"""
        SELECT mes_competencia, uf, {MONEY} AS total, CAST(count(*) AS BIGINT) AS payments
        FROM benefit_payments GROUP BY ALL""",
    "distinct_beneficiaries_by_state": """
        SELECT uf, CAST(count(DISTINCT nis_favorecido) AS BIGINT) AS beneficiaries
        FROM benefit_payments GROUP BY uf""",
    "payment_percentiles_by_state": """
        SELECT uf, CAST(count(valor_parcela) AS BIGINT) AS n,
               quantile_cont(valor_parcela, 0.5) AS p50, quantile_cont(valor_parcela, 0.9) AS p90,
               quantile_cont(valor_parcela, 0.99) AS p99
        FROM benefit_payments GROUP BY uf""",
    "retroactive_payment_share": """
        SELECT uf, CAST(count(*) AS BIGINT) AS payments,
               CAST(count(*) FILTER (WHERE TRY_CAST(mes_referencia AS INTEGER)
                                         < TRY_CAST(mes_competencia AS INTEGER)) AS BIGINT) AS retroactive,
               count(*) FILTER (WHERE TRY_CAST(mes_referencia AS INTEGER)
                                    < TRY_CAST(mes_competencia AS INTEGER)) / count(*) AS share
        FROM benefit_payments GROUP BY uf""",
    "dedupe_benefit_payments": "SELECT DISTINCT * FROM benefit_payments",
    "top_municipalities_by_benefit": f"""
        SELECT sg_uf, position, cd_municipio, nm_municipio, total FROM (
          SELECT m.sg_uf, m.cd_municipio, m.nm_municipio, t.total,
                 CAST(row_number() OVER (PARTITION BY m.sg_uf ORDER BY t.total DESC, m.cd_municipio)
                      AS BIGINT) AS position
          FROM (SELECT codigo_municipio_siafi, {MONEY} AS total FROM benefit_payments GROUP BY 1) t
          JOIN municipalities m ON m.cd_municipio = t.codigo_municipio_siafi) r
        WHERE position <= 10""",
    "sum_measures": TOTALS_T0,
    "percentile_exact": f"""
        SELECT CAST(count(x) AS BIGINT) AS n, quantile_cont(CAST(x AS DOUBLE), 0.95) AS p95_x
        FROM ({TOTALS_T0}) t0""",
    "filter_below_percentile": T1,
    "trim_sequential": T,
    "pearson": f"SELECT CAST(regr_count(y, x) AS BIGINT) AS n, {_r('x', 'y')} AS r FROM ({T}) t",
    "column_extents": f"SELECT min(x) AS min_x, max(y) AS max_y FROM ({T}) t",
    "train_test_split": SPLIT,
    "scaler_fit": SCALER,
    "scaler_transform": f"SELECT cisp, is_test, x, z FROM ({Z}) z",
    "scaler_inverse": f"SELECT cisp, z, z * scale + mean AS x_restored FROM ({Z}) z WHERE is_test",
    "ols_fit": f"""
        SELECT slope_scaled, intercept_scaled, slope_scaled / scale AS slope,
               intercept_scaled - slope_scaled * mean / scale AS intercept FROM ({MODEL}) m""",
    "ols_predict": PRED,
    "residuals": f"SELECT cisp, prediction, y - prediction AS residual FROM ({PRED}) p",
    "predict_scenarios": f"""
        SELECT CAST(s.x AS BIGINT) AS x, m.intercept_scaled + m.slope_scaled * (s.x - m.mean) / m.scale
               AS prediction
        FROM ({MODEL}) m, (VALUES (400000), (500000), (600000)) s(x)""",
    "pearson_by_region": f"""
        SELECT regiao, CAST(count(*) AS BIGINT) AS n, {_r('x', 'y')} AS r FROM (
          SELECT cisp, regiao, coalesce(sum(roubo_veiculo), 0) AS x, coalesce(sum(recuperacao_veiculos), 0) AS y
          FROM precinct_monthly WHERE cisp IS NOT NULL GROUP BY cisp, regiao) t GROUP BY regiao""",
    "ols_by_region": """
        SELECT regiao, CAST(count(*) AS BIGINT) AS n, coalesce(regr_slope(y, x), 0) AS slope,
               avg(y) - coalesce(regr_slope(y, x), 0) * avg(x) AS intercept FROM (
          SELECT cisp, regiao, coalesce(sum(roubo_veiculo), 0) AS x, coalesce(sum(recuperacao_veiculos), 0) AS y
          FROM precinct_monthly WHERE cisp IS NOT NULL GROUP BY cisp, regiao) t GROUP BY regiao""",
    "vote_share_payment_correlation": f"""
        SELECT s.NR_VOTAVEL, CAST(count(*) AS BIGINT) AS n, {_r('s.share', 'b.valor_parcela')} AS r
        FROM (SELECT NR_TURNO, SG_UF, NR_VOTAVEL,
                     CASE WHEN sum(votes) OVER (PARTITION BY NR_TURNO, SG_UF) <> 0
                          THEN votes / sum(votes) OVER (PARTITION BY NR_TURNO, SG_UF) END AS share
              FROM (SELECT NR_TURNO, SG_UF, NR_VOTAVEL, coalesce(sum(QT_VOTOS), 0) AS votes
                    FROM ({CURRENT_VOTES}) c WHERE NR_VOTAVEL NOT IN (95, 96) GROUP BY ALL) t) s
        JOIN ({STATE_TOTALS}) b ON s.SG_UF = b.uf
        WHERE s.NR_TURNO = 2 AND s.NR_VOTAVEL IN (13, 22)
        GROUP BY s.NR_VOTAVEL""",
    "state_winners": f"SELECT * FROM ({VOTE_SHARES}) s QUALIFY votes = max(votes) OVER (PARTITION BY NR_TURNO, SG_UF)",
    "upsert_precinct_revisions": f"SELECT {PRECINCTS_OUT} FROM ({CURRENT_PRECINCTS}) c",
    "pearson_by_year": f"""
        SELECT ano, CAST(regr_count(y, x) AS BIGINT) AS n, {_r('x', 'y')} AS r FROM (
          SELECT ano, cisp, sum(roubo_veiculo) AS x, sum(recuperacao_veiculos) AS y
          FROM ({CURRENT_PRECINCTS}) c GROUP BY ano, cisp) t GROUP BY ano""",
    "precinct_region_monthly_series": f"""
        SELECT regiao, ano, mes, CAST(count(DISTINCT cisp) AS BIGINT) AS precincts,
               CAST(sum(roubo_veiculo) AS BIGINT) AS roubo_veiculo,
               CAST(sum(recuperacao_veiculos) AS BIGINT) AS recuperacao_veiculos,
               CASE WHEN sum(roubo_veiculo) <> 0 THEN sum(recuperacao_veiculos) / sum(roubo_veiculo) END
                 AS recovery_ratio
        FROM ({CURRENT_PRECINCTS}) c GROUP BY regiao, ano, mes""",
    "preview_rows": f"""
        SELECT CAST(row_number() OVER (ORDER BY atualizado_em, cisp NULLS FIRST, ano, mes, fase) AS BIGINT)
               AS position, {PRECINCTS_OUT} FROM precinct_monthly QUALIFY position <= 5""",
    "regional_correlation_all_candidates": f"""
        SELECT t.NR_TURNO, t.NR_VOTAVEL, k.NM_VOTAVEL, CAST(count(*) AS BIGINT) AS n,
               {_r('t.votes', 'b.valor_parcela')} AS r
        FROM (SELECT NR_TURNO, NR_VOTAVEL, SG_UF, coalesce(sum(QT_VOTOS), 0) AS votes FROM vote_tallies
              WHERE NR_VOTAVEL IN (SELECT NR_VOTAVEL FROM candidates) GROUP BY ALL) t
        JOIN ({STATE_TOTALS}) b ON t.SG_UF = b.uf
        JOIN candidates k ON k.NR_VOTAVEL = t.NR_VOTAVEL
        GROUP BY t.NR_TURNO, t.NR_VOTAVEL, k.NM_VOTAVEL""",
    "municipal_correlation_study": f"""
        SELECT v.NR_VOTAVEL, CAST(count(*) AS BIGINT) AS n, {_r('v.votes', 'p.total')} AS r
        FROM (SELECT NR_VOTAVEL, CD_MUNICIPIO, coalesce(sum(QT_VOTOS), 0) AS votes FROM vote_tallies
              WHERE {RUNOFF} GROUP BY ALL) v
        JOIN (SELECT codigo_municipio_siafi, {MONEY} AS total FROM benefit_payments GROUP BY 1) p
          ON v.CD_MUNICIPIO = p.codigo_municipio_siafi
        GROUP BY v.NR_VOTAVEL""",
    "trimmed_out_precincts": f"""
        SELECT cisp, x, y, 'first' AS stage,
               (SELECT quantile_cont(CAST(x AS DOUBLE), 0.95) FROM ({TOTALS_T0}) q) AS cutoff
        FROM ({TOTALS_T0}) t0 WHERE x >= (SELECT quantile_cont(CAST(x AS DOUBLE), 0.95) FROM ({TOTALS_T0}) q)
        UNION ALL
        SELECT cisp, x, y, 'second' AS stage,
               (SELECT quantile_cont(CAST(y AS DOUBLE), 0.99) FROM ({T1}) q) AS cutoff
        FROM ({T1}) t1 WHERE y >= (SELECT quantile_cont(CAST(y AS DOUBLE), 0.99) FROM ({T1}) q)""",
    "r2_holdout": R2,
    "r2_grade": f"""
        SELECT r2, CASE WHEN r2 > 0.7 THEN 'good' WHEN r2 >= 0.5 THEN 'moderate' WHEN r2 < 0.5 THEN 'doubtful'
                   END AS grade FROM ({R2}) s""",
    "actual_vs_predicted": f"""
        SELECT cisp, x, 'actual' AS series, CAST(y AS DOUBLE) AS value FROM ({PRED}) p
        UNION ALL SELECT cisp, x, 'predicted' AS series, prediction AS value FROM ({PRED}) p""",
    "trend_line": f"""
        SELECT CAST(g AS BIGINT) AS g, lo + g * (hi - lo) / 99 AS x_g,
               intercept + slope * (lo + g * (hi - lo) / 99) AS y_hat
        FROM (SELECT coalesce(regr_slope(y, x), 0) AS slope,
                     avg(y) - coalesce(regr_slope(y, x), 0) * avg(x) AS intercept,
                     CAST(min(x) AS DOUBLE) AS lo, CAST(max(x) AS DOUBLE) AS hi FROM ({T}) t) f,
             range(100) r(g)""",
    "retotalised_sections": """
        WITH d AS (SELECT DISTINCT * FROM vote_tallies),
        w AS (SELECT *, min(DT_GERACAO) OVER s AS f, max(DT_GERACAO) OVER s AS l FROM d
              WINDOW s AS (PARTITION BY CD_MUNICIPIO, NR_ZONA, NR_SECAO, NR_TURNO)),
        b AS (SELECT CD_MUNICIPIO, NR_ZONA, NR_SECAO, NR_TURNO, NR_VOTAVEL,
                     sum(CASE WHEN DT_GERACAO = f THEN coalesce(QT_VOTOS, 0) ELSE 0 END) AS vf,
                     sum(CASE WHEN DT_GERACAO = l THEN coalesce(QT_VOTOS, 0) ELSE 0 END) AS vl
              FROM w WHERE f < l GROUP BY ALL),
        v AS (SELECT CD_MUNICIPIO, NR_ZONA, NR_SECAO, NR_TURNO, count(DISTINCT DT_GERACAO) AS versions,
                     min(f) AS first_at, max(l) AS last_at FROM w WHERE f < l GROUP BY ALL)
        SELECT v.CD_MUNICIPIO, v.NR_ZONA, v.NR_SECAO, v.NR_TURNO, CAST(v.versions AS BIGINT) AS versions,
               CAST(v.first_at AS TIMESTAMP) AS first_at, CAST(v.last_at AS TIMESTAMP) AS last_at,
               CAST(sum(b.vf) AS BIGINT) AS votes_first,
               CAST(sum(b.vl) AS BIGINT) AS votes_last,
               CAST(count(*) FILTER (WHERE b.vf <> b.vl) AS BIGINT) AS changed_ballots
        FROM v JOIN b USING (CD_MUNICIPIO, NR_ZONA, NR_SECAO, NR_TURNO)
        GROUP BY ALL""",
    "correlation_matrix_measures": _matrix(),
    "format_locale_numbers": f"""
        SELECT uf, valor_parcela, translate(format('{{:,.2f}}', valor_parcela), ',.', '.,') AS total_text
        FROM ({STATE_TOTALS}) s""",
    "validate_benefit_payments": """
        SELECT mes_competencia, mes_referencia, upper(trim(uf)) AS uf, codigo_municipio_siafi, nome_municipio,
               cpf_favorecido, nis_favorecido, nome_favorecido, valor_parcela
        FROM benefit_payments
        WHERE upper(trim(uf)) IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT',
                                  'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP',
                                  'TO')
          AND valor_parcela IS NOT NULL""",
    "validate_vote_tallies": f"""
        SELECT {VOTES_OUT} FROM vote_tallies
        WHERE SG_UF IS NOT NULL AND QT_VOTOS IS NOT NULL AND QT_VOTOS >= 0 AND NR_TURNO IN (1, 2)
          AND (NR_VOTAVEL IN (95, 96) OR NR_VOTAVEL IN (SELECT NR_VOTAVEL FROM candidates))""",
    "trimmed_regression_study": TRIMMED_SUMMARY,
    "vote_payment_rank_correlation": f"""
        SELECT NM_VOTAVEL AS grp, CAST(count(*) AS BIGINT) AS n, {_r('rx', 'ry')} AS rho FROM (
          SELECT NM_VOTAVEL,
                 rank() OVER (PARTITION BY NM_VOTAVEL ORDER BY QT_VOTOS)
                   + (count(*) OVER (PARTITION BY NM_VOTAVEL, QT_VOTOS) - 1) / 2.0 AS rx,
                 rank() OVER (PARTITION BY NM_VOTAVEL ORDER BY valor_parcela)
                   + (count(*) OVER (PARTITION BY NM_VOTAVEL, valor_parcela) - 1) / 2.0 AS ry
          FROM ({JOINED}) j) r
        GROUP BY NM_VOTAVEL""",
    "payment_concentration_by_state": f"""
        SELECT sg_uf, CAST(count(*) AS BIGINT) AS municipalities, sum(total) AS total, max(share) AS top_share,
               sum(share * share) AS herfindahl
        FROM (SELECT m.sg_uf, t.total,
                     CASE WHEN sum(t.total) OVER (PARTITION BY m.sg_uf) > 0
                          THEN t.total / sum(t.total) OVER (PARTITION BY m.sg_uf) END AS share
              FROM (SELECT codigo_municipio_siafi, {MONEY} AS total FROM benefit_payments GROUP BY 1) t
              JOIN municipalities m ON m.cd_municipio = t.codigo_municipio_siafi) s
        GROUP BY sg_uf""",
    "vote_payment_correlation_per_capita": f"""
        SELECT NM_VOTAVEL AS grp, CAST(count(*) AS BIGINT) AS n, {_r('v', 'p')} AS r
        FROM (SELECT j.NM_VOTAVEL, j.QT_VOTOS / i.people AS v, j.valor_parcela / i.people AS p
              FROM ({JOINED}) j
              JOIN (SELECT sg_uf, sum(populacao) AS people
                    FROM municipalities JOIN municipality_population USING (cd_municipio) GROUP BY sg_uf) i
                ON i.sg_uf = j.SG_UF AND i.people > 0) s
        GROUP BY NM_VOTAVEL""",
    "payment_share_by_municipality_size": f"""
        SELECT band, CAST(count(*) AS BIGINT) AS municipalities,
               CAST(coalesce(sum(populacao), 0) AS BIGINT) AS inhabitants, coalesce(sum(total), 0) AS payments,
               coalesce(sum(total), 0) / sum(sum(total)) OVER () AS payment_share,
               coalesce(sum(populacao), 0) / sum(sum(populacao)) OVER () AS population_share
        FROM (SELECT populacao, total,
                     CASE WHEN populacao IS NULL THEN 'unknown' WHEN populacao <= 5000 THEN '0-5000'
                          WHEN populacao <= 10000 THEN '5001-10000' WHEN populacao <= 20000 THEN '10001-20000'
                          WHEN populacao <= 50000 THEN '20001-50000' WHEN populacao <= 100000 THEN '50001-100000'
                          WHEN populacao <= 500000 THEN '100001-500000' ELSE '500001+' END AS band
              FROM municipality_population m
              FULL JOIN (SELECT codigo_municipio_siafi, {MONEY} AS total FROM benefit_payments GROUP BY 1) t
                ON t.codigo_municipio_siafi = m.cd_municipio) s
        GROUP BY band""",
    "municipality_profile": f"""
        SELECT m.cd_municipio, m.nm_municipio, m.sg_uf, i.populacao AS inhabitants,
               coalesce(p.total, 0) AS payments, coalesce(p.people, 0) AS beneficiaries,
               CASE WHEN i.populacao > 0 THEN coalesce(p.total, 0) / i.populacao END AS payments_per_inhabitant,
               CAST(coalesce(v.votes, 0) AS BIGINT) AS runoff_votes,
               CASE WHEN v.votes > 0 THEN coalesce(v.votes_13, 0) / v.votes END AS share_13,
               CAST(r.robberies AS BIGINT) AS vehicle_robberies
        FROM municipalities m
        LEFT JOIN municipality_population i USING (cd_municipio)
        LEFT JOIN (SELECT codigo_municipio_siafi AS cd_municipio, {MONEY} AS total,
                          count(DISTINCT nis_favorecido) AS people
                   FROM benefit_payments GROUP BY 1) p USING (cd_municipio)
        LEFT JOIN (SELECT CD_MUNICIPIO AS cd_municipio, sum(QT_VOTOS) AS votes,
                          sum(QT_VOTOS) FILTER (NR_VOTAVEL = 13) AS votes_13
                   FROM vote_tallies WHERE {RUNOFF} GROUP BY 1) v USING (cd_municipio)
        LEFT JOIN (SELECT mcirc AS cd_municipio, coalesce(sum(roubo_veiculo), 0) AS robberies
                   FROM precinct_monthly GROUP BY 1) r USING (cd_municipio)""",
    "precinct_outlier_flags": PRECINCT_OUTLIERS,
    "kfold_r2": KFOLD,
    "bootstrap_pearson_interval": BOOTSTRAP_INTERVAL,
    "trend_band": TREND_BAND,
    "load_table": """
        SELECT file_id, dataset,
               CASE WHEN lower(trim(format)) IN ('csv', 'excel') THEN lower(trim(format)) END AS reader,
               CASE WHEN lower(trim(format)) = 'csv' THEN
                 CASE WHEN charset IS NULL THEN 'utf-8'
                      WHEN lower(trim(charset)) IN ('latin 1', 'latin1', 'latin-1', 'iso-8859-1', 'iso8859-1',
                                                    'iso_8859_1') THEN 'iso-8859-1'
                      WHEN lower(trim(charset)) IN ('utf-8', 'utf8') THEN 'utf-8' END END AS charset,
               CASE WHEN lower(trim(format)) = 'csv' THEN coalesce(separator, ',') END AS separator,
               CASE WHEN lower(trim(format)) IN ('csv', 'excel') THEN 'ok' ELSE 'unsupported' END AS status
        FROM source_files""",
    "municipality_name_matches": NAME_MATCHES,
    "beneficiary_payment_spells": PAYMENT_SPELLS,
    "payment_gini_by_state": PAYMENT_GINI,
    "vote_results_all_levels": RESULTS_ALL_LEVELS,
    "precinct_counts_as_known": COUNTS_AS_KNOWN,
    "payment_change_by_first_round_vote": PAYMENT_CHANGE,
}
