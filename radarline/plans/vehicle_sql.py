"""Reference SQL (DuckDB dialect) of the vehicle queries: plain statements of what each returns, by day or by pair."""

from radarline.plans.reference_sql import ALL_VIOLATIONS_CTE

TIMELINE_CTE = """
deployed AS (
  SELECT DISTINCT upper(rtrim(cd_placa)) AS placa, upper(rtrim(ds_categoria)) AS categoria, upper(rtrim(ds_obra)) AS obra, dt_inicio, dt_fim
  FROM category_history WHERE ds_categoria IS NOT NULL AND (dt_fim IS NULL OR dt_fim >= dt_inicio)
),
horizon AS (SELECT max(greatest(dt_inicio, coalesce(dt_fim, dt_inicio))) + 1 AS ende FROM deployed),
by_day AS (
  SELECT placa, categoria, obra, dt_inicio, CAST(unnest(generate_series(dt_inicio, coalesce(dt_fim, ende), INTERVAL 1 DAY)) AS DATE) AS dia
  FROM deployed, horizon
),
applied AS (
  SELECT * FROM by_day
  QUALIFY row_number() OVER (PARTITION BY placa, dia ORDER BY dt_inicio DESC, categoria, obra NULLS FIRST) = 1
),
runs AS (
  SELECT *, dia - CAST(row_number() OVER (PARTITION BY placa, categoria, obra ORDER BY dia) AS INTEGER) AS run FROM applied
),
timeline AS (
  SELECT placa, min(dia) AS inicio, CASE WHEN max(dia) < (SELECT ende FROM horizon) THEN max(dia) END AS fim, categoria, obra
  FROM runs GROUP BY placa, categoria, obra, run
)"""

DEPLOYMENT_TIMELINE = "WITH " + TIMELINE_CTE + """
SELECT placa, inicio, fim, categoria, obra FROM timeline"""

LIKELY_DRIVERS = "WITH " + ALL_VIOLATIONS_CTE + """,
unnamed AS (
  SELECT id_excesso, upper(rtrim(cd_placa)) AS placa, dh_excesso_velocidade AS t FROM av GROUP BY ALL
  HAVING NOT bool_or(nm_colaborador IS NOT NULL AND rtrim(nm_colaborador) <> '')
),
driven AS (
  SELECT upper(rtrim(cd_placa)) AS placa, upper(rtrim(nm_colaborador)) AS motorista, dh_ini_mov, dh_ult_mov FROM driver_sessions
  WHERE cd_placa IS NOT NULL AND dh_ini_mov <= dh_ult_mov AND rtrim(nm_colaborador) <> ''
),
antes AS (
  SELECT id_excesso, motorista, (epoch_us(t) - epoch_us(dh_ult_mov)) / 3.6e9 AS horas
  FROM unnamed JOIN driven USING (placa) WHERE dh_ult_mov < t
  QUALIFY row_number() OVER (PARTITION BY id_excesso ORDER BY dh_ult_mov DESC, motorista) = 1
),
depois AS (
  SELECT id_excesso, motorista, (epoch_us(dh_ini_mov) - epoch_us(t)) / 3.6e9 AS horas
  FROM unnamed JOIN driven USING (placa) WHERE dh_ini_mov > t
  QUALIFY row_number() OVER (PARTITION BY id_excesso ORDER BY dh_ini_mov, motorista) = 1
)
SELECT u.id_excesso, placa, t, a.motorista, a.horas, d.motorista, d.horas
FROM unnamed u LEFT JOIN antes a USING (id_excesso) LEFT JOIN depois d USING (id_excesso)"""

PEAK_VEHICLES_IN_USE = "WITH " + TIMELINE_CTE + """,
days AS (SELECT CAST(unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)) AS DATE) AS dt),
moving AS (
  SELECT dt, s.placa, t.obra, greatest(dh_ini_mov, CAST(dt AS TIMESTAMP)) AS a, dh_ult_mov AS b
  FROM (SELECT upper(rtrim(cd_placa)) AS placa, dh_ini_mov, dh_ult_mov FROM driver_sessions WHERE cd_placa IS NOT NULL AND dh_ini_mov <= dh_ult_mov) s
  JOIN days ON CAST(dh_ini_mov AS DATE) <= dt AND CAST(dh_ult_mov AS DATE) >= dt
  LEFT JOIN timeline t ON t.placa = s.placa AND dt >= t.inicio AND (t.fim IS NULL OR dt <= t.fim)
),
counted AS (
  SELECT x.obra, x.dt, x.a, count(DISTINCT y.placa) AS n FROM (SELECT DISTINCT obra, dt, a FROM moving) x
  JOIN moving y ON x.dt = y.dt AND x.obra IS NOT DISTINCT FROM y.obra AND x.a BETWEEN y.a AND y.b GROUP BY ALL
)
SELECT obra, dt, n, a FROM counted QUALIFY row_number() OVER (PARTITION BY obra, dt ORDER BY n DESC, a) = 1"""

SPEEDING_TOGETHER = "WITH " + ALL_VIOLATIONS_CTE + """,
e AS (
  SELECT DISTINCT av.id_excesso, upper(rtrim(av.cd_placa)) AS placa, upper(rtrim(s.nm_uf)) AS uf, upper(rtrim(s.nm_cidade)) AS cidade,
    upper(rtrim(s.ds_endereco)) AS endereco, av.dh_excesso_velocidade AS t
  FROM av JOIN speed_events s USING (id_excesso) WHERE rtrim(s.ds_endereco) <> ''
)
SELECT a.placa, b.placa, count(*), count(DISTINCT CAST(a.t AS DATE)), min(least(a.t, b.t)), max(greatest(a.t, b.t))
FROM e a JOIN e b ON a.endereco = b.endereco AND a.placa < b.placa AND a.uf IS NOT DISTINCT FROM b.uf AND a.cidade IS NOT DISTINCT FROM b.cidade
  AND abs(epoch_us(a.t) - epoch_us(b.t)) <= {minutes} * 60000000
GROUP BY a.placa, b.placa"""

SILENT_TRACKERS = """WITH
s AS (SELECT upper(rtrim(cd_placa)) AS placa, dh_ini_mov AS a, dh_ult_mov AS b FROM driver_sessions WHERE cd_placa IS NOT NULL AND dh_ini_mov <= dh_ult_mov),
parts AS (
  SELECT placa, false AS na_semana, a, least(b, TIMESTAMP '{as_of}' - INTERVAL 7 DAY) AS b FROM s WHERE a < TIMESTAMP '{as_of}' - INTERVAL 7 DAY
  UNION ALL
  SELECT placa, true, greatest(a, TIMESTAMP '{as_of}' - INTERVAL 7 DAY), least(b, TIMESTAMP '{as_of}') FROM s
  WHERE a < TIMESTAMP '{as_of}' AND b > TIMESTAMP '{as_of}' - INTERVAL 7 DAY
),
reached AS (
  SELECT *, max(b) OVER (PARTITION BY placa, na_semana ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until FROM parts
),
hours AS (
  SELECT placa, na_semana, sum(greatest(0, epoch_us(b) - greatest(epoch_us(a), coalesce(epoch_us(until), epoch_us(a))))) / 3.6e9 AS h
  FROM reached GROUP BY ALL
),
e AS (
  SELECT upper(rtrim(cd_placa)) AS placa, count(DISTINCT id_excesso) AS n, max(dh_excesso_velocidade) AS ultimo FROM speed_events
  WHERE dh_excesso_velocidade < TIMESTAMP '{as_of}' - INTERVAL 7 DAY GROUP BY 1
)
SELECT w.placa, w.h, CASE WHEN p.h > 0 THEN w.h * coalesce(e.n, 0) / p.h END, e.ultimo
FROM hours w LEFT JOIN hours p ON p.placa = w.placa AND NOT p.na_semana LEFT JOIN e ON e.placa = w.placa
WHERE w.na_semana AND w.h > 0 AND w.placa NOT IN (
  SELECT upper(rtrim(cd_placa)) FROM speed_events WHERE CAST(dh_excesso_velocidade AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1)"""

SHIFT_HOUR_RISK = "WITH " + ALL_VIOLATIONS_CTE + """,
s AS (SELECT DISTINCT * FROM driver_sessions WHERE cd_placa IS NOT NULL AND dh_ini_mov <= dh_ult_mov),
pairs AS (
  SELECT CAST(greatest(0, ceil((epoch_us(t) - epoch_us(dh_ini_mov)) / 3.6e9) - 1) AS BIGINT) AS hora
  FROM (SELECT DISTINCT id_excesso, cd_placa, dh_excesso_velocidade AS t FROM av) e
  JOIN s ON upper(rtrim(s.cd_placa)) = upper(rtrim(e.cd_placa)) AND t BETWEEN dh_ini_mov AND dh_ult_mov
),
counted AS (SELECT hora, count(*) AS n FROM pairs GROUP BY hora),
filled AS (
  SELECT hora, n, (SELECT sum(greatest(0, least((epoch_us(dh_ult_mov) - epoch_us(dh_ini_mov)) / 3.6e9, hora + 1) - hora)) FROM s) AS horas FROM counted
)
SELECT hora, n, horas, CASE WHEN horas > 0 THEN 100 * n / horas END FROM filled"""
