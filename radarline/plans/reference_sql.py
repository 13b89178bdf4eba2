"""Reference SQL (DuckDB dialect) stating what the report queries return.

Each constant is a complete query over views named after the input tables;
``{as_of}`` and similar placeholders are filled with ``str.format``. The
tests run them in DuckDB and compare with the Spark plans.
"""

# Unicode white space stripped from address and duration cells (Python's str.strip set).
WS = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
      "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")

# Confirmed violations over all dates, one row per (event row, covering session row).
VIOLATION_ROWS_CTE = """
heavy AS (
  SELECT DISTINCT upper(rtrim(ds_categoria)) AS cat FROM category_history
  WHERE ds_categoria IS NOT NULL
    AND NOT contains(upper(rtrim(ds_categoria)), 'LEVE')
    AND NOT contains(upper(rtrim(ds_categoria)), 'PICKUP MEDIA')
),
classified AS (
  SELECT e.*,
    CASE WHEN contains(upper(rtrim(ds_categoria)), 'LEVE') OR contains(upper(rtrim(ds_categoria)), 'PICKUP MEDIA')
         THEN 121.0 ELSE 88.0 END AS limite
  FROM speed_events e
  WHERE nu_velocidade >= 88 AND (
    ((contains(upper(rtrim(ds_categoria)), 'LEVE') OR contains(upper(rtrim(ds_categoria)), 'PICKUP MEDIA'))
      AND nu_velocidade >= 121)
    OR (NOT contains(upper(rtrim(ds_categoria)), 'LEVE') AND NOT contains(upper(rtrim(ds_categoria)), 'PICKUP MEDIA')
      AND upper(rtrim(ds_categoria)) IN (SELECT cat FROM heavy)))
),
sess AS (
  SELECT * FROM driver_sessions
  WHERE cd_placa IS NOT NULL AND dh_ini_mov IS NOT NULL AND dh_ult_mov IS NOT NULL
),
vrows AS (
  SELECT c.*,
    CASE WHEN c.nm_colaborador IS NULL OR rtrim(c.nm_colaborador) = '' THEN s.nm_colaborador
         ELSE c.nm_colaborador END AS nm_resolvido,
    CASE WHEN c.id_ibutton IS NULL OR rtrim(c.id_ibutton) = '' THEN s.cd_ibutton
         ELSE c.id_ibutton END AS ibutton_resolvido,
    s.dh_ini_mov AS sessao_ini
  FROM classified c LEFT JOIN sess s
    ON upper(rtrim(s.cd_placa)) = upper(rtrim(c.cd_placa))
   AND c.dh_excesso_velocidade BETWEEN s.dh_ini_mov AND s.dh_ult_mov
)"""

WEEKLY_ROWS_CTE = VIOLATION_ROWS_CTE + """,
weekly AS (
  SELECT id_excesso, nm_resolvido AS nm_colaborador, cd_placa, ds_obra, id_rastreador,
    ibutton_resolvido AS id_ibutton, dh_excesso_velocidade, hr_duracao, fl_distancia, nu_velocidade,
    ds_endereco, nm_cidade, nm_uf, ds_categoria
  FROM vrows
  WHERE CAST(dh_excesso_velocidade AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
)"""

DURATION_SECONDS = (
    "CASE WHEN regexp_matches(regexp_replace(hr_duracao, '^" + WS + "+|" + WS + "+$', '', 'g'), "
    "'^([0-9]+):([0-5][0-9]):([0-5][0-9])$') THEN "
    "TRY_CAST(regexp_extract(regexp_replace(hr_duracao, '^" + WS + "+|" + WS + "+$', '', 'g'), "
    "'^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 1) AS BIGINT) * 3600 + "
    "CAST(regexp_extract(regexp_replace(hr_duracao, '^" + WS + "+|" + WS + "+$', '', 'g'), "
    "'^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 2) AS BIGINT) * 60 + "
    "CAST(regexp_extract(regexp_replace(hr_duracao, '^" + WS + "+|" + WS + "+$', '', 'g'), "
    "'^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 3) AS BIGINT) END"
)

WEEKDAY = ("['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', "
           "'Sábado'][dayofweek(dh_excesso_velocidade) + 1]")

DETAIL_COLS = ("nm_colaborador, cd_placa, ds_obra, id_rastreador, id_ibutton, dh_excesso_velocidade, "
               "hr_duracao, fl_distancia, nu_velocidade, ds_endereco, nm_cidade, nm_uf, ds_categoria")

DETAIL_CTE = WEEKLY_ROWS_CTE + """,
detail AS (
  SELECT """ + DETAIL_COLS + """, """ + WEEKDAY + """ AS Dia_da_semana
  FROM weekly WHERE """ + DURATION_SECONDS + """ >= 30
)"""

WEEKLY_VIOLATIONS = "WITH " + WEEKLY_ROWS_CTE + "\nSELECT * FROM weekly"

WEEKLY_VIOLATION_DETAIL = "WITH " + DETAIL_CTE + "\nSELECT * FROM detail ORDER BY dh_excesso_velocidade DESC"

WEEKLY_TOP_DRIVERS = "WITH " + DETAIL_CTE + """
SELECT nm_colaborador, ds_obra, qtd_excesso_semana FROM (
  SELECT upper(rtrim(nm_colaborador)) AS kn, upper(rtrim(ds_obra)) AS ks,
    min(nm_colaborador) AS nm_colaborador, min(ds_obra) AS ds_obra, count(*) AS qtd_excesso_semana
  FROM detail WHERE nm_colaborador IS NOT NULL AND rtrim(nm_colaborador) <> ''
  GROUP BY 1, 2
) ORDER BY qtd_excesso_semana DESC, kn ASC, ks ASC NULLS LAST LIMIT 20"""

DIRECTORY_CTE = """
cells AS (
  SELECT contact_id, centro_de_custo AS obra, email1 AS email, 1 AS slot FROM site_contacts
  UNION ALL SELECT contact_id, centro_de_custo, email2, 2 FROM site_contacts
  UNION ALL SELECT contact_id, centro_de_custo, email3, 3 FROM site_contacts
),
firsts AS (
  SELECT obra, email, min(contact_id * 4 + slot) AS first_visit FROM cells
  WHERE obra IS NOT NULL AND email IS NOT NULL GROUP BY obra, email
),
directory AS (
  SELECT obra, string_agg(email, ';' ORDER BY first_visit) AS emails FROM firsts GROUP BY obra
)"""

SITE_ADDRESS_FIRST_SEEN = "WITH " + DIRECTORY_CTE + """
SELECT obra, email, CAST(row_number() OVER (PARTITION BY obra ORDER BY first_visit) AS INTEGER) AS ordem
FROM firsts"""

SITE_RECIPIENT_DIRECTORY = "WITH " + DIRECTORY_CTE + "\nSELECT obra, emails FROM directory ORDER BY obra"

SITE_DETAIL_CTE = WEEKLY_ROWS_CTE + "," + DIRECTORY_CTE + """,
site_detail AS (
  SELECT d.obra, """ + ", ".join("w." + c.strip() for c in DETAIL_COLS.split(",")) + """,
    """ + WEEKDAY.replace("dh_excesso_velocidade", "w.dh_excesso_velocidade") + """ AS Dia_da_semana
  FROM weekly w JOIN directory d ON upper(rtrim(w.ds_obra)) = upper(rtrim(d.obra))
)"""

SITE_WEEKLY_DETAIL = ("WITH " + SITE_DETAIL_CTE
                      + "\nSELECT * FROM site_detail ORDER BY obra, dh_excesso_velocidade DESC")

SITE_TOP_DRIVERS = "WITH " + SITE_DETAIL_CTE + """
SELECT obra, nm_colaborador, ds_obra, qtd_excesso_semana FROM (
  SELECT obra, min(nm_colaborador) AS nm_colaborador, min(ds_obra) AS ds_obra, count(*) AS qtd_excesso_semana,
    row_number() OVER (PARTITION BY obra ORDER BY count(*) DESC, upper(rtrim(nm_colaborador)) ASC) AS pos
  FROM site_detail WHERE nm_colaborador IS NOT NULL AND rtrim(nm_colaborador) <> ''
  GROUP BY obra, upper(rtrim(nm_colaborador))
) WHERE pos <= 20 ORDER BY obra, pos"""


def fill(template: str, **params) -> str:
    """Substitute ``{name}`` placeholders (plain text replacement, so regex braces stay intact)."""
    out = template
    for key, value in params.items():
        out = out.replace("{" + key + "}", str(value))
    return out


# ---------------------------------------------------------------- all dates

ALL_VIOLATIONS_CTE = VIOLATION_ROWS_CTE + """,
av_full AS (
  SELECT id_excesso, nm_resolvido AS nm_colaborador, any_value(cd_placa) AS cd_placa, any_value(ds_obra) AS ds_obra,
    any_value(dh_excesso_velocidade) AS dh_excesso_velocidade, any_value(nu_velocidade) AS nu_velocidade,
    any_value(ds_categoria) AS ds_categoria, any_value(limite) AS limite,
    any_value(cd_ano_mes) AS cd_ano_mes, any_value(cd_filial) AS cd_filial, any_value(centrodecusto) AS centrodecusto,
    any_value(id_superior) AS id_superior, any_value(nm_gestor) AS nm_gestor, any_value(nm_uf) AS nm_uf,
    any_value(nm_cidade) AS nm_cidade, any_value(ds_endereco) AS ds_endereco
  FROM vrows WHERE dh_excesso_velocidade IS NOT NULL
  GROUP BY id_excesso, nm_resolvido
),
av AS (
  SELECT *, CAST(dh_excesso_velocidade AS DATE) AS dt,
    CAST(date_trunc('week', CAST(dh_excesso_velocidade AS DATE)) AS DATE) AS semana,
    upper(rtrim(nm_colaborador)) AS motorista, upper(rtrim(ds_obra)) AS obra,
    (nm_colaborador IS NOT NULL AND rtrim(nm_colaborador) <> '') AS named
  FROM av_full
)"""

ALL_VIOLATIONS = "WITH " + ALL_VIOLATIONS_CTE + """
SELECT id_excesso, nm_colaborador, cd_placa, ds_obra, dh_excesso_velocidade, nu_velocidade, ds_categoria,
  dt, semana, limite FROM av"""

WEEKLY_SITE_SUMMARY = "WITH " + ALL_VIOLATIONS_CTE + """
SELECT semana, obra, count(DISTINCT id_excesso) AS n_eventos,
  count(DISTINCT CASE WHEN named THEN motorista END) AS n_motoristas,
  count(DISTINCT id_excesso) - count(DISTINCT CASE WHEN named THEN id_excesso END) AS n_sem_motorista,
  max(nu_velocidade) AS velocidade_max
FROM av GROUP BY semana, obra"""

DRIVER_WEEKLY_HISTORY = "WITH " + ALL_VIOLATIONS_CTE + """
SELECT semana, motorista, obra, count(DISTINCT id_excesso) AS n_eventos
FROM av WHERE named GROUP BY semana, motorista, obra"""

ROLLING_28_DAY_COUNTS = "WITH " + ALL_VIOLATIONS_CTE + """,
daily AS (SELECT motorista, obra, dt, count(DISTINCT id_excesso) AS n_dia FROM av WHERE named GROUP BY 1, 2, 3)
SELECT d.motorista, d.obra, d.dt, d.n_dia,
  (SELECT count(DISTINCT a.id_excesso) FROM av a WHERE a.named AND a.motorista = d.motorista
     AND a.obra IS NOT DISTINCT FROM d.obra AND a.dt BETWEEN d.dt - 27 AND d.dt) AS n_28d
FROM daily d"""

REOFFENCE_AFTER_GAP = "WITH " + ALL_VIOLATIONS_CTE + """,
days AS (SELECT DISTINCT motorista, dt FROM av WHERE named),
prev AS (SELECT motorista, dt, lag(dt) OVER (PARTITION BY motorista ORDER BY dt) AS data_anterior FROM days)
SELECT motorista, dt, data_anterior, CAST(dt - data_anterior AS INTEGER) AS dias
FROM prev WHERE dt - data_anterior >= 14"""

EXCEEDANCE_BY_DRIVER = "WITH " + ALL_VIOLATIONS_CTE + """,
ev AS (
  SELECT DISTINCT motorista, obra, id_excesso, nu_velocidade - limite AS excesso FROM av
  WHERE named AND dt BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
)
SELECT motorista, obra, count(*) AS n_eventos, max(excesso) AS excesso_max, avg(excesso) AS excesso_medio
FROM ev GROUP BY motorista, obra"""

TIME_BAND = """CASE
  WHEN CAST(dh_excesso_velocidade AS TIME) BETWEEN TIME '03:01:00' AND TIME '06:00:00' THEN '03:00 - 06:00'
  WHEN CAST(dh_excesso_velocidade AS TIME) BETWEEN TIME '06:01:00' AND TIME '09:00:00' THEN '06:00 - 09:00'
  WHEN CAST(dh_excesso_velocidade AS TIME) BETWEEN TIME '09:01:00' AND TIME '12:00:00' THEN '09:00 - 12:00'
  WHEN CAST(dh_excesso_velocidade AS TIME) BETWEEN TIME '12:00:00' AND TIME '15:00:00' THEN '12:00 - 15:00'
  WHEN CAST(dh_excesso_velocidade AS TIME) BETWEEN TIME '15:01:00' AND TIME '18:00:00' THEN '15:00 - 18:00'
  WHEN CAST(dh_excesso_velocidade AS TIME) BETWEEN TIME '18:01:00' AND TIME '21:00:00' THEN '18:00 - 21:00'
  WHEN CAST(dh_excesso_velocidade AS TIME) BETWEEN TIME '21:01:00' AND TIME '23:59:00' THEN '21:00 - 00:00'
  WHEN CAST(dh_excesso_velocidade AS TIME) BETWEEN TIME '00:00:00' AND TIME '03:00:00' THEN '00:00 - 03:00'
  ELSE '0' END"""

WEEK_EVENTS_CTE = ALL_VIOLATIONS_CTE + """,
wev AS (
  SELECT id_excesso, any_value(ds_obra) AS ds_obra, any_value(obra) AS obra,
    any_value(dh_excesso_velocidade) AS dh_excesso_velocidade, any_value(nm_uf) AS nm_uf,
    any_value(nm_cidade) AS nm_cidade, any_value(ds_endereco) AS ds_endereco
  FROM av WHERE dt BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1 GROUP BY id_excesso
)"""

VIOLATION_TIME_BAND_COUNTS = "WITH " + WEEK_EVENTS_CTE + """
SELECT obra, """ + WEEKDAY + """ AS Dia_da_semana, """ + TIME_BAND + """ AS faixa_hora, count(*) AS n_eventos
FROM wev GROUP BY 1, 2, 3"""

STATE_CITY_ROLLUP = "WITH " + WEEK_EVENTS_CTE + """
SELECT 'cidade' AS nivel, nm_uf, nm_cidade, count(*) AS n_eventos FROM wev GROUP BY nm_uf, nm_cidade
UNION ALL SELECT 'uf', nm_uf, NULL, count(*) FROM wev GROUP BY nm_uf
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM wev"""

TOP_LOCATIONS = "WITH " + WEEK_EVENTS_CTE + """
SELECT obra, CAST(posicao AS INTEGER) AS posicao, nm_cidade, ds_endereco, n_eventos FROM (
  SELECT obra, nm_cidade, ds_endereco, count(*) AS n_eventos,
    row_number() OVER (PARTITION BY obra ORDER BY count(*) DESC, nm_cidade ASC NULLS LAST,
                       ds_endereco ASC NULLS LAST) AS posicao
  FROM wev GROUP BY obra, nm_cidade, ds_endereco
) WHERE posicao <= 10"""

MANAGER_WEEKLY_ROLLUP = "WITH " + ALL_VIOLATIONS_CTE + """
SELECT semana, id_superior, min(nm_gestor) AS nm_gestor, count(DISTINCT id_excesso) AS n_eventos,
  count(DISTINCT CASE WHEN named THEN motorista END) AS n_motoristas
FROM av GROUP BY semana, id_superior"""

COST_CENTRE_MONTHLY = "WITH " + ALL_VIOLATIONS_CTE + """,
ev AS (SELECT DISTINCT id_excesso, cd_ano_mes, cd_filial, centrodecusto, nu_velocidade FROM av)
SELECT cd_ano_mes, cd_filial, centrodecusto, count(*) AS n_eventos, avg(nu_velocidade) AS velocidade_media
FROM ev GROUP BY 1, 2, 3"""

MONTHLY_TOP_DRIVERS = "WITH " + ALL_VIOLATIONS_CTE + """
SELECT cd_ano_mes, CAST(posicao AS INTEGER) AS posicao, motorista, obra, n_eventos FROM (
  SELECT cd_ano_mes, motorista, obra, count(DISTINCT id_excesso) AS n_eventos,
    row_number() OVER (PARTITION BY cd_ano_mes ORDER BY count(DISTINCT id_excesso) DESC, motorista ASC,
                       obra ASC NULLS LAST) AS posicao
  FROM av WHERE named GROUP BY cd_ano_mes, motorista, obra
) WHERE posicao <= 20"""

CROSS_SITE_DRIVERS = "WITH " + ALL_VIOLATIONS_CTE + """,
r AS (SELECT * FROM av WHERE named AND ds_obra IS NOT NULL AND dt BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1)
SELECT motorista, list_sort(list(DISTINCT obra)) AS obras, count(DISTINCT id_excesso) AS n_eventos
FROM r GROUP BY motorista HAVING count(DISTINCT obra) >= 2"""

CLASSIFIED_EVENTS_CTE = """
heavy AS (
  SELECT DISTINCT upper(rtrim(ds_categoria)) AS cat FROM category_history
  WHERE ds_categoria IS NOT NULL
    AND NOT contains(upper(rtrim(ds_categoria)), 'LEVE')
    AND NOT contains(upper(rtrim(ds_categoria)), 'PICKUP MEDIA')
),
ev1 AS (
  SELECT id_excesso, any_value(ds_categoria) AS ds_categoria, any_value(nu_velocidade) AS nu_velocidade
  FROM speed_events GROUP BY id_excesso
),
cls AS (
  SELECT id_excesso, ds_categoria, nu_velocidade,
    CASE WHEN ds_categoria IS NULL THEN 'unknown'
         WHEN contains(upper(rtrim(ds_categoria)), 'LEVE') OR contains(upper(rtrim(ds_categoria)), 'PICKUP MEDIA')
           THEN 'light'
         WHEN upper(rtrim(ds_categoria)) IN (SELECT cat FROM heavy) THEN 'heavy'
         ELSE 'unlisted' END AS classe
  FROM ev1
),
cls2 AS (
  SELECT *, CASE classe WHEN 'light' THEN 121.0 WHEN 'heavy' THEN 88.0 END AS limite FROM cls
)"""

SPEEDING_CLASSIFICATION = "WITH " + CLASSIFIED_EVENTS_CTE + """
SELECT id_excesso, ds_categoria, nu_velocidade, classe, limite,
  coalesce(limite IS NOT NULL AND nu_velocidade IS NOT NULL AND nu_velocidade >= limite, false) AS excesso
FROM cls2"""

SPEED_HISTOGRAM_BY_CATEGORY = "WITH " + CLASSIFIED_EVENTS_CTE + """
SELECT classe, CAST(5 * floor(nu_velocidade / 5) AS INTEGER) AS faixa, count(*) AS n_eventos
FROM cls2 WHERE nu_velocidade IS NOT NULL GROUP BY 1, 2"""

HEAVY_CATEGORY_LIST = """
SELECT upper(rtrim(ds_categoria)) AS categoria, count(*) AS n_linhas FROM category_history
WHERE ds_categoria IS NOT NULL AND NOT contains(upper(rtrim(ds_categoria)), 'LEVE')
  AND NOT contains(upper(rtrim(ds_categoria)), 'PICKUP MEDIA')
GROUP BY 1"""

EVENT_CALENDAR_LABELS = """
SELECT id_excesso, CAST(dh_excesso_velocidade AS DATE) AS dt, """ + WEEKDAY + """ AS Dia_da_semana,
  """ + TIME_BAND + """ AS faixa_hora
FROM (SELECT id_excesso, any_value(dh_excesso_velocidade) AS dh_excesso_velocidade FROM speed_events
      WHERE dh_excesso_velocidade IS NOT NULL GROUP BY id_excesso)"""

PAIRS_CTE = """
sess AS (
  SELECT * FROM driver_sessions
  WHERE cd_placa IS NOT NULL AND dh_ini_mov IS NOT NULL AND dh_ult_mov IS NOT NULL
),
pairs AS (
  SELECT e.id_excesso, e.cd_placa, e.dh_excesso_velocidade, e.nm_colaborador, e.id_ibutton,
    s.nm_colaborador AS sessao_nm_colaborador, s.cd_ibutton AS sessao_cd_ibutton, s.dh_ini_mov, s.dh_ult_mov
  FROM speed_events e LEFT JOIN sess s
    ON upper(rtrim(s.cd_placa)) = upper(rtrim(e.cd_placa))
   AND e.dh_excesso_velocidade BETWEEN s.dh_ini_mov AND s.dh_ult_mov
)"""

SESSION_INTERVAL_JOIN = "WITH " + PAIRS_CTE + """
SELECT id_excesso, cd_placa, dh_excesso_velocidade, sessao_nm_colaborador, sessao_cd_ibutton, dh_ini_mov, dh_ult_mov
FROM pairs"""

PAIRS_ONE_COPY_CTE = PAIRS_CTE.replace("FROM speed_events e LEFT JOIN", "FROM (SELECT DISTINCT * FROM speed_events) e LEFT JOIN")

DRIVER_ATTRIBUTION = "WITH " + PAIRS_ONE_COPY_CTE + """,
g AS (
  SELECT id_excesso, count(dh_ini_mov) AS n_sessoes, any_value(nm_colaborador) AS nm, any_value(id_ibutton) AS k,
    list_sort(list(DISTINCT sessao_nm_colaborador) FILTER (WHERE sessao_nm_colaborador IS NOT NULL)) AS snames,
    list_sort(list(DISTINCT sessao_cd_ibutton) FILTER (WHERE sessao_cd_ibutton IS NOT NULL)) AS skeys
  FROM pairs GROUP BY id_excesso
)
SELECT id_excesso, n_sessoes,
  CASE WHEN nm IS NOT NULL AND rtrim(nm) <> '' THEN 'event'
       WHEN len(coalesce(snames, [])) > 0 THEN 'session' ELSE 'none' END AS fonte,
  CASE WHEN nm IS NOT NULL AND rtrim(nm) <> '' THEN [nm] ELSE coalesce(snames, []) END AS nomes,
  CASE WHEN k IS NOT NULL AND rtrim(k) <> '' THEN [k] ELSE coalesce(skeys, []) END AS chaves
FROM g"""

ATTRIBUTION_CONFLICTS = "WITH " + PAIRS_CTE + """
SELECT id_excesso, any_value(nm_colaborador) AS nome_evento, list_sort(list(DISTINCT sessao_nm_colaborador)) AS nomes_sessao
FROM pairs
WHERE nm_colaborador IS NOT NULL AND rtrim(nm_colaborador) <> '' AND sessao_nm_colaborador IS NOT NULL
  AND upper(rtrim(sessao_nm_colaborador)) <> upper(rtrim(nm_colaborador))
GROUP BY id_excesso"""

UNMATCHED_EVENTS_BY_PLATE = "WITH " + PAIRS_CTE + """
SELECT upper(rtrim(cd_placa)) AS placa, CAST(dh_excesso_velocidade AS DATE) AS dt, count(DISTINCT id_excesso) AS n_eventos
FROM pairs WHERE dh_excesso_velocidade IS NOT NULL AND id_excesso NOT IN (
  SELECT id_excesso FROM pairs WHERE dh_ini_mov IS NOT NULL)
GROUP BY 1, 2"""


# ---------------------------------------------------------------- audits

UNATTRIBUTED_VIOLATIONS = "WITH " + VIOLATION_ROWS_CTE + """,
wk AS (SELECT * FROM vrows WHERE CAST(dh_excesso_velocidade AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1),
pe AS (
  SELECT id_excesso, bool_or(nm_resolvido IS NOT NULL AND rtrim(nm_resolvido) <> '') AS named,
    bool_or(sessao_ini IS NOT NULL) AS covered, any_value(ds_obra) AS ds_obra, any_value(cd_placa) AS cd_placa
  FROM wk GROUP BY id_excesso
)
SELECT upper(rtrim(ds_obra)) AS obra, upper(rtrim(cd_placa)) AS placa, count(*) AS n_eventos,
  count(*) FILTER (WHERE NOT covered) AS n_sem_sessao
FROM pe WHERE NOT named GROUP BY 1, 2"""

OVERLAPPING_SESSIONS = """
WITH s AS (
  SELECT DISTINCT * FROM driver_sessions
  WHERE cd_placa IS NOT NULL AND dh_ini_mov IS NOT NULL AND dh_ult_mov IS NOT NULL AND dh_ini_mov <= dh_ult_mov
), k AS (
  SELECT *, upper(rtrim(cd_placa)) AS placa,
    row_number() OVER (ORDER BY dh_ini_mov NULLS FIRST, dh_ult_mov NULLS FIRST, nm_colaborador NULLS FIRST,
                       cd_ibutton NULLS FIRST, cd_placa NULLS FIRST) AS rk
  FROM s
)
SELECT a.placa, a.dh_ini_mov AS ini_a, a.dh_ult_mov AS fim_a, a.nm_colaborador AS motorista_a, a.cd_ibutton AS chave_a,
  b.dh_ini_mov AS ini_b, b.dh_ult_mov AS fim_b, b.nm_colaborador AS motorista_b, b.cd_ibutton AS chave_b,
  CASE WHEN greatest(a.dh_ini_mov, b.dh_ini_mov) = least(a.dh_ult_mov, b.dh_ult_mov) THEN 'touching'
       ELSE 'overlap' END AS tipo
FROM k a JOIN k b ON a.placa = b.placa AND a.rk < b.rk
  AND a.dh_ini_mov <= b.dh_ult_mov AND b.dh_ini_mov <= a.dh_ult_mov"""

CATEGORY_AUDIT = """
WITH heavy AS (
  SELECT DISTINCT upper(rtrim(ds_categoria)) AS cat FROM category_history
  WHERE ds_categoria IS NOT NULL AND NOT contains(upper(rtrim(ds_categoria)), 'LEVE')
    AND NOT contains(upper(rtrim(ds_categoria)), 'PICKUP MEDIA')
), e AS (SELECT ds_categoria, count(DISTINCT id_excesso) AS n FROM speed_events GROUP BY 1),
h AS (SELECT ds_categoria, count(*) AS n FROM category_history GROUP BY 1),
u AS (
  SELECT coalesce(e.ds_categoria, h.ds_categoria) AS ds_categoria, coalesce(e.n, 0) AS n_eventos,
    coalesce(h.n, 0) AS n_historico
  FROM e FULL OUTER JOIN h ON e.ds_categoria IS NOT DISTINCT FROM h.ds_categoria
)
SELECT ds_categoria, upper(rtrim(ds_categoria)) AS categoria_norm,
  CASE WHEN ds_categoria IS NULL THEN 'unknown'
       WHEN contains(upper(rtrim(ds_categoria)), 'LEVE') OR contains(upper(rtrim(ds_categoria)), 'PICKUP MEDIA')
         THEN 'light'
       WHEN upper(rtrim(ds_categoria)) IN (SELECT cat FROM heavy) THEN 'heavy' ELSE 'unlisted' END AS classe,
  n_eventos, n_historico
FROM u"""

RECIPIENT_COVERAGE_AUDIT = "WITH " + WEEKLY_ROWS_CTE + "," + DIRECTORY_CTE + """,
g AS (SELECT upper(rtrim(obra)) AS obra, count(*) AS n FROM directory GROUP BY 1),
ev AS (SELECT upper(rtrim(ds_obra)) AS obra, count(DISTINCT id_excesso) AS n FROM weekly WHERE ds_obra IS NOT NULL GROUP BY 1)
SELECT coalesce(g.obra, ev.obra) AS obra, coalesce(g.n, 0) AS n_grupos, coalesce(ev.n, 0) AS n_eventos,
  CASE WHEN coalesce(g.n, 0) = 0 THEN 'sem_destinatarios' WHEN coalesce(ev.n, 0) = 0 THEN 'sem_eventos'
       ELSE 'ok' END AS situacao
FROM g FULL OUTER JOIN ev ON g.obra = ev.obra"""

CONTACT_ADDRESS_QUALITY = """
WITH cells AS (
  SELECT contact_id, 'email1' AS coluna, email1 AS valor FROM site_contacts WHERE email1 IS NOT NULL
  UNION ALL SELECT contact_id, 'email2', email2 FROM site_contacts WHERE email2 IS NOT NULL
  UNION ALL SELECT contact_id, 'email3', email3 FROM site_contacts WHERE email3 IS NOT NULL
), p AS (
  SELECT *, list_transform(regexp_split_to_array(valor, '[;,]'),
                           lambda x: regexp_replace(x, '^""" + WS + "+|" + WS + """+$', '', 'g')) AS pieces
  FROM cells
), q AS (
  SELECT *, list_filter(pieces, lambda x: x <> '') AS filled FROM p
)
SELECT contact_id, coluna, valor, CAST(len(filled) AS INTEGER) AS n_enderecos,
  CASE WHEN len(filled) = 0 THEN 'vazio'
       WHEN len(list_filter(filled, lambda x: NOT regexp_full_match(x, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+')
                                        OR regexp_matches(x, '""" + WS + """'))) > 0 THEN 'invalido'
       WHEN len(pieces) > 1 THEN 'multiplo'
       WHEN regexp_replace(valor, '^""" + WS + "+|" + WS + """+$', '', 'g') <> valor THEN 'espacos'
       ELSE 'ok' END AS problema
FROM q"""

NAMESAKE_REPORT = """
SELECT upper(rtrim(nm_colaborador)) AS motorista, upper(rtrim(ds_obra)) AS obra,
  list_sort(list(DISTINCT id_colaborador)) AS ids, count(DISTINCT id_excesso) AS n_eventos
FROM speed_events
WHERE nm_colaborador IS NOT NULL AND rtrim(nm_colaborador) <> '' AND id_colaborador IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT id_colaborador) >= 2"""

IBUTTON_NAME_CONFLICTS = """
SELECT cd_ibutton, list_sort(list(DISTINCT upper(rtrim(nm_colaborador)))) AS nomes, count(*) AS n_sessoes
FROM driver_sessions WHERE cd_ibutton IS NOT NULL AND nm_colaborador IS NOT NULL
GROUP BY cd_ibutton HAVING count(DISTINCT upper(rtrim(nm_colaborador))) >= 2"""

DUPLICATE_EVENT_AUDIT = """
SELECT CAST(dh_carga AS DATE) AS dt_carga, count(*) AS linhas, count(DISTINCT id_excesso) AS ids_distintos,
  count(*) - count(DISTINCT id_excesso) AS copias_extras
FROM speed_events GROUP BY 1"""

SITE_NAME_RECONCILIATION = "WITH " + DIRECTORY_CTE + """,
g AS (SELECT upper(rtrim(obra)) AS k, list_sort(list(obra)) AS grupos FROM directory GROUP BY 1)
SELECT e.ds_obra, upper(rtrim(e.ds_obra)) AS obra_norm, count(DISTINCT e.id_excesso) AS n_eventos,
  coalesce(any_value(g.grupos), []) AS grupos
FROM speed_events e LEFT JOIN g ON upper(rtrim(e.ds_obra)) = g.k
WHERE e.ds_obra IS NOT NULL GROUP BY e.ds_obra"""

CATEGORY_BACKFILL_FROM_HISTORY = """
WITH ev AS (SELECT DISTINCT id_excesso, cd_placa, dh_excesso_velocidade, ds_categoria FROM speed_events),
cand AS (
  SELECT ev.id_excesso, upper(rtrim(h.ds_categoria)) AS cat, h.dt_inicio
  FROM ev JOIN category_history h ON upper(rtrim(h.cd_placa)) = upper(rtrim(ev.cd_placa))
   AND h.ds_categoria IS NOT NULL AND h.dt_inicio <= CAST(ev.dh_excesso_velocidade AS DATE)
   AND (h.dt_fim IS NULL OR CAST(ev.dh_excesso_velocidade AS DATE) <= h.dt_fim)
  WHERE ev.ds_categoria IS NULL OR rtrim(ev.ds_categoria) = ''
), best AS (
  SELECT id_excesso, cat FROM (
    SELECT *, row_number() OVER (PARTITION BY id_excesso ORDER BY dt_inicio DESC, cat ASC) AS rn FROM cand
  ) WHERE rn = 1
)
SELECT ev.id_excesso,
  CASE WHEN ev.ds_categoria IS NOT NULL AND rtrim(ev.ds_categoria) <> '' THEN ev.ds_categoria ELSE best.cat END AS categoria,
  CASE WHEN ev.ds_categoria IS NOT NULL AND rtrim(ev.ds_categoria) <> '' THEN 'evento'
       WHEN best.cat IS NOT NULL THEN 'historico' ELSE 'nenhuma' END AS origem
FROM ev LEFT JOIN best ON ev.id_excesso = best.id_excesso"""

PLATE_DRIVER_COUNTS = """
SELECT upper(rtrim(cd_placa)) AS placa, CAST(date_trunc('week', CAST(dh_ini_mov AS DATE)) AS DATE) AS semana,
  count(*) AS n_sessoes, count(DISTINCT upper(rtrim(nm_colaborador))) AS n_motoristas
FROM driver_sessions
WHERE cd_placa IS NOT NULL AND dh_ini_mov IS NOT NULL AND dh_ult_mov IS NOT NULL AND dh_ini_mov <= dh_ult_mov
GROUP BY 1, 2"""


# ---------------------------------------------------------------- report date ranges

TAGGED_CTE = VIOLATION_ROWS_CTE + """,
dates AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(CAST(DATE '{first}' AS TIMESTAMP),
    CAST(DATE '{last}' AS TIMESTAMP), INTERVAL '{step}' DAY) t(d)
),
tagged AS (
  SELECT v.*, dates.as_of FROM vrows v JOIN dates
    ON CAST(v.dh_excesso_velocidade AS DATE) BETWEEN dates.as_of - 7 AND dates.as_of - 1
)"""

RANKED_CTE = TAGGED_CTE + """,
det AS (
  SELECT * FROM tagged WHERE """ + DURATION_SECONDS + """ >= 30
    AND nm_resolvido IS NOT NULL AND rtrim(nm_resolvido) <> ''
),
ranked AS (
  SELECT * FROM (
    SELECT as_of, upper(rtrim(nm_resolvido)) AS kn, upper(rtrim(ds_obra)) AS ks, min(nm_resolvido) AS nm,
      min(ds_obra) AS obra, count(*) AS qtd,
      row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, upper(rtrim(nm_resolvido)) ASC,
                         upper(rtrim(ds_obra)) ASC NULLS LAST) AS pos
    FROM det GROUP BY as_of, upper(rtrim(nm_resolvido)), upper(rtrim(ds_obra))
  ) WHERE pos <= 20
)"""

WEEKLY_TOP_DRIVERS_HISTORY = "WITH " + RANKED_CTE + """
SELECT as_of, CAST(pos AS INTEGER) AS posicao, nm AS nm_colaborador, obra AS ds_obra, qtd AS qtd_excesso_semana
FROM ranked"""

RANK_MOVEMENT = "WITH " + RANKED_CTE + """,
a AS (SELECT * FROM ranked WHERE as_of = DATE '{last}'),
b AS (SELECT * FROM ranked WHERE as_of = DATE '{first}')
SELECT coalesce(a.kn, b.kn) AS motorista, CASE WHEN a.kn IS NOT NULL THEN a.ks ELSE b.ks END AS obra,
  CAST(a.pos AS INTEGER) AS posicao_atual, a.qtd AS qtd_atual, CAST(b.pos AS INTEGER) AS posicao_anterior,
  b.qtd AS qtd_anterior
FROM a FULL OUTER JOIN b ON a.kn = b.kn AND a.ks IS NOT DISTINCT FROM b.ks"""

REPEAT_OFFENDERS = "WITH " + RANKED_CTE + """,
idx AS (
  SELECT kn, ks, as_of, qtd, CAST((as_of - DATE '{first}') / 7 AS BIGINT) AS i FROM ranked
),
isl AS (
  SELECT *, i - row_number() OVER (PARTITION BY kn, ks ORDER BY i) AS island FROM idx
)
SELECT kn AS motorista, ks AS obra, min(as_of) AS inicio, max(as_of) AS fim, CAST(count(*) AS INTEGER) AS n_semanas,
  sum(qtd) AS total
FROM isl GROUP BY kn, ks, island HAVING count(*) >= 3"""

LATE_ARRIVAL_AUDIT = "WITH " + TAGGED_CTE + """,
pe AS (
  SELECT as_of, id_excesso, any_value(ds_obra) AS ds_obra, any_value(dh_carga) AS dh_carga FROM tagged
  GROUP BY as_of, id_excesso
)
SELECT as_of, upper(rtrim(ds_obra)) AS obra, count(*) AS n_eventos,
  count(*) FILTER (WHERE dh_carga >= CAST(as_of AS TIMESTAMP)) AS n_atrasados
FROM pe GROUP BY 1, 2"""

REPORT_RESTATEMENT = "WITH " + WEEKLY_ROWS_CTE.replace(
    "ibutton_resolvido AS id_ibutton,", "ibutton_resolvido AS id_ibutton, dh_carga,") + """,
det AS (
  SELECT * FROM weekly WHERE """ + DURATION_SECONDS + """ >= 30
    AND nm_colaborador IS NOT NULL AND rtrim(nm_colaborador) <> ''
)
SELECT upper(rtrim(nm_colaborador)) AS motorista, upper(rtrim(ds_obra)) AS obra,
  count(*) FILTER (WHERE dh_carga < CAST(DATE '{as_of}' AS TIMESTAMP)) AS qtd_relatorio, count(*) AS qtd_final
FROM det GROUP BY 1, 2
HAVING count(*) FILTER (WHERE dh_carga < CAST(DATE '{as_of}' AS TIMESTAMP)) <> count(*)"""


# ---------------------------------------------------------------- ingestion and exports

INGEST_SPEED_EVENTS = """
SELECT *, CAST(dh_excesso_velocidade AS DATE) AS dt_excesso,
  TRY_CAST(""" + DURATION_SECONDS + """ AS INTEGER) AS duracao_s
FROM speed_events WHERE dh_excesso_velocidade IS NOT NULL AND nu_velocidade IS NOT NULL"""

SPEED_EVENTS_QUARANTINE = """
SELECT id_excesso, cd_placa, dh_excesso_velocidade, nu_velocidade, dh_carga,
  CASE WHEN dh_excesso_velocidade IS NULL THEN 'missing_time' ELSE 'missing_speed' END AS reason
FROM speed_events WHERE dh_excesso_velocidade IS NULL OR nu_velocidade IS NULL"""

INGEST_DRIVER_SESSIONS = """
SELECT *, upper(rtrim(cd_placa)) AS placa_norm FROM driver_sessions
WHERE cd_placa IS NOT NULL AND dh_ini_mov IS NOT NULL AND dh_ult_mov IS NOT NULL AND dh_ini_mov <= dh_ult_mov"""

DRIVER_SESSIONS_QUARANTINE = """
SELECT * FROM (
  SELECT *, CASE WHEN cd_placa IS NULL THEN 'missing_plate' WHEN dh_ini_mov IS NULL THEN 'missing_start'
    WHEN dh_ult_mov IS NULL THEN 'missing_end' WHEN dh_ini_mov > dh_ult_mov THEN 'inverted' END AS reason
  FROM driver_sessions
) WHERE reason IS NOT NULL"""

INGEST_SITE_CONTACTS = """
SELECT contact_id, centro_de_custo AS CENTRO_DE_CUSTO, regional AS REGIONAL, email1 AS EMAIL1, gerente AS GERENTE,
  email2 AS EMAIL2, transporte AS TRANSPORTE, email3 AS EMAIL3
FROM site_contacts"""

INCREMENTAL_EVENT_LOAD = "SELECT DISTINCT * FROM speed_events"

EXPORT_WEEKLY_DETAIL = WEEKLY_VIOLATION_DETAIL
EXPORT_SITE_DETAIL = SITE_WEEKLY_DETAIL

RECIPIENT_SPLIT = "WITH " + DIRECTORY_CTE + """
SELECT obra, CAST(pos AS INTEGER) AS pos, regexp_replace(piece, '^""" + WS + "+|" + WS + """+$', '', 'g') AS endereco
FROM (SELECT obra, unnest(regexp_split_to_array(emails, '[;,]')) AS piece,
             generate_subscripts(regexp_split_to_array(emails, '[;,]'), 1) AS pos FROM directory)"""

RECIPIENT_DIGEST = "WITH " + SITE_DETAIL_CTE + """,
sent AS (SELECT DISTINCT obra FROM site_detail),
pieces AS (
  SELECT d.obra, regexp_replace(unnest(regexp_split_to_array(d.emails, '[;,]')), '^""" + WS + "+|" + WS + """+$', '', 'g') AS endereco
  FROM directory d JOIN sent s ON d.obra = s.obra
),
addr AS (SELECT DISTINCT obra, endereco FROM pieces WHERE endereco <> '')
SELECT endereco, list_sort(list(obra)) AS obras, count(*) AS n_mensagens FROM addr GROUP BY endereco"""


# ---------------------------------------------------------------- fleet usage

VALID_SESSIONS = """
SELECT * FROM driver_sessions
WHERE cd_placa IS NOT NULL AND dh_ini_mov IS NOT NULL AND dh_ult_mov IS NOT NULL AND dh_ini_mov <= dh_ult_mov"""

# Week pieces of each interval, then the union per (key, week) by gaps and islands.
UNION_HOURS_CTE = """
pieces AS (
  SELECT k, CAST(w AS DATE) AS semana, greatest(s, w) AS a, least(e, w + INTERVAL 7 DAY) AS b
  FROM (SELECT k, s, e, unnest(generate_series(date_trunc('week', s), date_trunc('week', e), INTERVAL 7 DAY)) AS w
        FROM iv)
),
starts AS (SELECT k, semana, a, max(b) AS b FROM pieces WHERE b >= a GROUP BY k, semana, a),
flag AS (
  SELECT *, CASE WHEN max(b) OVER (PARTITION BY k, semana ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      IS NULL OR a > max(b) OVER (PARTITION BY k, semana ORDER BY a
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            THEN 1 ELSE 0 END AS fresh
  FROM starts
),
isl AS (SELECT *, sum(fresh) OVER (PARTITION BY k, semana ORDER BY a ROWS UNBOUNDED PRECEDING) AS island FROM flag),
spans AS (SELECT k, semana, island, min(a) AS a, max(b) AS b FROM isl GROUP BY 1, 2, 3),
hours AS (SELECT k, semana, sum(epoch_us(b) - epoch_us(a)) / 3600000000.0 AS horas FROM spans GROUP BY 1, 2)"""

DRIVER_HOURS = """
WITH iv AS (
  SELECT upper(rtrim(nm_colaborador)) AS k, dh_ini_mov AS s, dh_ult_mov AS e FROM (""" + VALID_SESSIONS + """)
  WHERE nm_colaborador IS NOT NULL
),""" + UNION_HOURS_CTE + """
SELECT k AS motorista, semana, horas FROM hours WHERE horas > 0"""

EXPOSURE_RATE = "WITH " + ALL_VIOLATIONS_CTE + """,
iv AS (SELECT upper(rtrim(cd_placa)) AS k, dh_ini_mov AS s, dh_ult_mov AS e FROM (""" + VALID_SESSIONS + """)),""" + UNION_HOURS_CTE + """,
cnt AS (SELECT upper(rtrim(cd_placa)) AS placa, semana, count(DISTINCT id_excesso) AS n FROM av GROUP BY 1, 2),
j AS (
  SELECT coalesce(h.k, c.placa) AS placa, coalesce(h.semana, c.semana) AS semana, coalesce(h.horas, 0.0) AS horas,
    coalesce(c.n, 0) AS n_eventos
  FROM hours h FULL OUTER JOIN cnt c ON h.k = c.placa AND h.semana = c.semana
)
SELECT placa, semana, horas, n_eventos, CASE WHEN horas > 0 THEN 100.0 * n_eventos / horas END AS taxa
FROM j WHERE horas > 0 OR n_eventos > 0"""

SPEEDING_EPISODES = "WITH " + ALL_VIOLATIONS_CTE + """,
ev AS (
  SELECT id_excesso, upper(rtrim(any_value(cd_placa))) AS placa, any_value(dh_excesso_velocidade) AS t,
    any_value(nu_velocidade) AS v FROM av GROUP BY id_excesso
),
fl AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY placa ORDER BY t) IS NULL
                   OR t - lag(t) OVER (PARTITION BY placa ORDER BY t) > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS fresh
  FROM ev
),
ep AS (SELECT *, sum(fresh) OVER (PARTITION BY placa ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
       FROM fl)
SELECT placa, min(t) AS inicio, max(t) AS fim, count(*) AS n_eventos, max(v) AS velocidade_max
FROM ep GROUP BY placa, e"""

APPROX_HEAVY_PLATES = "WITH " + WEEKLY_ROWS_CTE + """,
ev AS (SELECT id_excesso, any_value(cd_placa) AS cd_placa FROM weekly GROUP BY id_excesso)
SELECT upper(rtrim(cd_placa)) AS placa, count(*) AS n_aprox FROM ev GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ev)"""

SITE_DAILY_COUNTS = "WITH " + CLASSIFIED_EVENTS_CTE + """,
tev AS (SELECT id_excesso, any_value(ds_obra) AS ds_obra, any_value(dh_excesso_velocidade) AS t
        FROM speed_events WHERE dh_excesso_velocidade IS NOT NULL GROUP BY id_excesso)
SELECT upper(rtrim(tev.ds_obra)) AS obra, CAST(tev.t AS DATE) AS dt, count(DISTINCT tev.id_excesso) AS n_eventos
FROM tev JOIN cls2 USING (id_excesso)
WHERE cls2.limite IS NOT NULL AND cls2.nu_velocidade IS NOT NULL AND cls2.nu_velocidade >= cls2.limite
GROUP BY 1, 2"""


# ---------------------------------------------------------------- HTML tables and outbox rows

def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _outbox_sql() -> dict[str, str]:
    """Reference SQL of the rendered tables and outbox rows, with the default template and settings."""
    from radarline.config import ReportConfig
    from radarline.plans.reports import DEFAULT_TEMPLATE, TABLE_HEAD, TABLE_OPEN

    cfg = ReportConfig()
    prefix, _, suffix = DEFAULT_TEMPLATE.partition("{table}")

    def esc(x: str) -> str:
        return (f"replace(replace(replace(coalesce(CAST({x} AS VARCHAR), ''), '&', '&amp;'), '<', '&lt;'), "
                f"'>', '&gt;')")

    row = (f"'<tr><td>' || {esc('nm_colaborador')} || '</td><td>' || {esc('ds_obra')} || '</td><td>' || "
           f"{esc('qtd_excesso_semana')} || '</td></tr>'")
    open_t = _sql_text(TABLE_OPEN + TABLE_HEAD + "<tbody>")
    close_t = _sql_text("</tbody></table>")
    ctes = SITE_DETAIL_CTE.replace(WEEKLY_ROWS_CTE, DETAIL_CTE, 1) + """,
granking AS (
  SELECT nm_colaborador, ds_obra, qtd_excesso_semana, pos FROM (
    SELECT min(nm_colaborador) AS nm_colaborador, min(ds_obra) AS ds_obra, count(*) AS qtd_excesso_semana,
      row_number() OVER (ORDER BY count(*) DESC, upper(rtrim(nm_colaborador)) ASC,
                         upper(rtrim(ds_obra)) ASC NULLS LAST) AS pos
    FROM detail WHERE nm_colaborador IS NOT NULL AND rtrim(nm_colaborador) <> ''
    GROUP BY upper(rtrim(nm_colaborador)), upper(rtrim(ds_obra))
  ) WHERE pos <= 20
),
gtable AS (
  SELECT """ + open_t + " || coalesce(string_agg(" + row + ", '' ORDER BY pos), '') || " + close_t + """ AS table_html,
    count(*) AS n_ranking_rows FROM granking
),
sranking AS (
  SELECT * FROM (
    SELECT obra, min(nm_colaborador) AS nm_colaborador, min(ds_obra) AS ds_obra, count(*) AS qtd_excesso_semana,
      row_number() OVER (PARTITION BY obra ORDER BY count(*) DESC, upper(rtrim(nm_colaborador)) ASC) AS pos
    FROM site_detail WHERE nm_colaborador IS NOT NULL AND rtrim(nm_colaborador) <> ''
    GROUP BY obra, upper(rtrim(nm_colaborador))
  ) WHERE pos <= 20
),
stable AS (
  SELECT obra, """ + open_t + " || string_agg(" + row + ", '' ORDER BY pos) || " + close_t + """ AS table_html,
    count(*) AS n_ranking_rows FROM sranking GROUP BY obra
),
pieces AS (
  SELECT obra, unnest(regexp_split_to_array(emails, '[;,]')) AS piece,
    generate_subscripts(regexp_split_to_array(emails, '[;,]'), 1) AS pos FROM directory
),
firstpos AS (
  SELECT obra, addr, min(pos) AS p FROM (
    SELECT obra, regexp_replace(piece, '^""" + WS + "+|" + WS + """+$', '', 'g') AS addr, pos FROM pieces
  ) WHERE addr <> '' GROUP BY obra, addr
),
rcpt AS (SELECT obra, list(addr ORDER BY p) AS recipients FROM firstpos GROUP BY obra),
sent AS (SELECT obra, count(*) AS n_detail_rows FROM site_detail GROUP BY obra),
site_tables AS (
  SELECT s.obra, coalesce(t.table_html, """ + open_t + " || " + close_t + """) AS table_html,
    coalesce(t.n_ranking_rows, 0) AS n_ranking_rows, s.n_detail_rows, r.recipients
  FROM sent s JOIN rcpt r ON s.obra = r.obra LEFT JOIN stable t ON s.obra = t.obra
),
global_row AS (
  SELECT 'global' AS scope, CAST(NULL AS VARCHAR) AS obra, """ + _sql_text(cfg.sender) + """ AS sender,
    CAST([] AS VARCHAR[]) AS recipients, """ + _sql_text(cfg.title) + """ AS subject,
    """ + _sql_text(prefix) + " || table_html || " + _sql_text(suffix) + """ AS body_html,
    '""" + cfg.detail_file_stem + """_{as_of}.csv' AS attachment_name,
    (SELECT count(*) FROM detail) AS n_detail_rows, n_ranking_rows
  FROM gtable
),
site_rows AS (
  SELECT 'site' AS scope, obra, """ + _sql_text(cfg.sender) + """ AS sender, recipients,
    """ + _sql_text(cfg.title + " - ") + """ || obra AS subject,
    """ + _sql_text(prefix) + " || table_html || " + _sql_text(suffix) + """ AS body_html,
    '""" + cfg.detail_file_stem + """_' || regexp_replace(regexp_replace(obra, '[^0-9A-Za-z._-]+', '_', 'g'),
      '^[_.]+|_+$', '', 'g') || '_' || substr(sha256(obra), 1, 8) || '.csv' AS attachment_name,
    n_detail_rows, n_ranking_rows
  FROM site_tables
)"""
    return {
        "render_ranking_html": "WITH " + ctes + """
SELECT 'global' AS scope, CAST(NULL AS VARCHAR) AS obra, table_html, n_ranking_rows FROM gtable
UNION ALL SELECT 'site', obra, table_html, n_ranking_rows FROM site_tables""",
        "render_report_body": "WITH " + ctes + """
SELECT 'global' AS scope, CAST(NULL AS VARCHAR) AS obra, """ + _sql_text(prefix) + " || table_html || "
        + _sql_text(suffix) + """ AS body_html FROM gtable
UNION ALL SELECT 'site', obra, """ + _sql_text(prefix) + " || table_html || " + _sql_text(suffix) + """
FROM site_tables""",
        "weekly_global_report": "WITH " + ctes + "\nSELECT * FROM global_row",
        "weekly_site_reports": "WITH " + ctes + "\nSELECT * FROM site_rows",
        "weekly_report_run": "WITH " + ctes + """
SELECT DATE '{as_of}' AS as_of, * FROM global_row UNION ALL SELECT DATE '{as_of}' AS as_of, * FROM site_rows""",
    }


OUTBOX_SQL = _outbox_sql()
RENDER_RANKING_HTML = OUTBOX_SQL["render_ranking_html"]
RENDER_REPORT_BODY = OUTBOX_SQL["render_report_body"]
WEEKLY_GLOBAL_REPORT = OUTBOX_SQL["weekly_global_report"]
WEEKLY_SITE_REPORTS = OUTBOX_SQL["weekly_site_reports"]
WEEKLY_REPORT_RUN = OUTBOX_SQL["weekly_report_run"]


def weekly_report_backfill_sql(dates) -> str:
    """The outbox rows of every report date: the union of the single-week runs."""
    return "\nUNION ALL\n".join(f"SELECT * FROM ({fill(WEEKLY_REPORT_RUN, as_of=d.isoformat())})" for d in dates)

MESSAGE_RECIPIENTS = "WITH run AS (" + WEEKLY_REPORT_RUN + """)
SELECT as_of, scope, obra, CAST(pos AS INTEGER) AS pos, endereco, sender, subject, attachment_name FROM (
  SELECT *, unnest(recipients) AS endereco, generate_subscripts(recipients, 1) AS pos FROM run
)"""

LATE_VIOLATION_SUPPLEMENT = "WITH " + VIOLATION_ROWS_CTE + """
SELECT nm_resolvido AS nm_colaborador, cd_placa, ds_obra, id_rastreador, ibutton_resolvido AS id_ibutton, dh_excesso_velocidade, hr_duracao,
  fl_distancia, nu_velocidade, ds_endereco, nm_cidade, nm_uf, ds_categoria, """ + WEEKDAY + """ AS Dia_da_semana, dh_carga,
  (SELECT min(r) FROM (SELECT CAST(unnest(generate_series(DATE '{as_of}' - 7000, DATE '{as_of}', INTERVAL 7 DAY)) AS DATE) AS r)
   WHERE r > CAST(dh_excesso_velocidade AS DATE)) AS relatorio
FROM vrows
WHERE CAST(dh_excesso_velocidade AS DATE) < DATE '{as_of}' - 7 AND dh_carga >= DATE '{as_of}' - 7 AND dh_carga < DATE '{as_of}' AND """ + DURATION_SECONDS + """ >= 30"""

# Line breaks in header values become blanks; surrounding white space goes.
_HEADER = "regexp_replace(regexp_replace({value}, '\\r\\n|[\\r\\n]', ' ', 'g'), '^" + WS + "+|" + WS + "+$', '', 'g')"

WEEKLY_MAIL_FILES = "WITH run AS (" + WEEKLY_REPORT_RUN + """)
SELECT as_of, scope, obra, regexp_replace(attachment_name, '[.]csv$', '') || '.eml' AS arquivo, """ + ", ".join(
    _HEADER.replace("{value}", v) + f" AS {n}" for v, n in (("sender", "from_header"), ("array_to_string(recipients, ', ')", "to_header"), ("subject", "subject"))) + """,
  attachment_name, n_detail_rows FROM run"""

DRIVER_RANK_POSITIONS = "WITH history AS (" + DRIVER_WEEKLY_HISTORY + """),
totals AS (SELECT motorista, obra, CAST(sum(n_eventos) AS BIGINT) AS n_eventos FROM history GROUP BY ALL)
SELECT row_number() OVER w AS posicao, motorista, obra, n_eventos, sum(n_eventos) OVER w / sum(n_eventos) OVER () AS parcela_acumulada
FROM totals WINDOW w AS (ORDER BY n_eventos DESC, motorista, obra NULLS LAST ROWS UNBOUNDED PRECEDING)"""

DISTINCT_DRIVERS_ANY_PERIOD = "WITH " + ALL_VIOLATIONS_CTE + """
SELECT obra, count(DISTINCT motorista) AS motoristas_aprox FROM av WHERE named AND semana BETWEEN DATE '{first}' AND DATE '{last}' GROUP BY obra"""
