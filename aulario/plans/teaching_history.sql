-- The lines at which a teaching's title or fields changed.
WITH writes AS (
    SELECT DISTINCT ON (site_id, id_corso, source_url, written_at) *
    FROM teaching_exports WHERE error IS NULL ORDER BY row_id DESC
), cells AS (
    SELECT site_id, id_corso, source_url, row_id, written_at, field,
        row_number() OVER cell = 1 AS is_first,
        val IS DISTINCT FROM lag(val) OVER cell AS differs
    FROM writes UNPIVOT INCLUDE NULLS (val FOR field IN (
        title, corso_di_studi, percorso, tipo_di_corso, anno_di_offerta, anno_di_corso,
        tipo_attivita_formativa, ambito, lingua, crediti, tipo_attivita_didattica, valutazione,
        periodo_didattico, docente_titolare, responsabili, durata, frequenza,
        modalita_didattica, settore_scientifico_disciplinare, sede, obiettivi_agenda,
        prerequisiti, obiettivi_formativi, contenuti, metodi_didattici,
        verifica_dell_apprendimento, altro, risorse_online, testi
    ))
    WINDOW cell AS (PARTITION BY site_id, id_corso, source_url, field ORDER BY written_at)
), versions AS (
    SELECT site_id, id_corso, source_url, row_id, written_at AS valid_from,
        coalesce(list(field ORDER BY field) FILTER (differs AND NOT is_first), []) AS changed
    FROM cells
    GROUP BY site_id, id_corso, source_url, row_id, written_at
    HAVING bool_or(is_first OR differs)
)
SELECT site_id, id_corso, source_url, (row_number() OVER teaching)::INT AS version_no, row_id,
    valid_from, lead(valid_from) OVER teaching AS valid_to, changed
FROM versions
WINDOW teaching AS (PARTITION BY site_id, id_corso, source_url ORDER BY valid_from)
