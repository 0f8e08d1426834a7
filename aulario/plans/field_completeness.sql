-- The share of each site's teachings in which a field is not blank.
WITH teachings AS (
    SELECT DISTINCT ON (site_id, id_corso, source_url) *
    FROM teaching_exports WHERE error IS NULL ORDER BY written_at DESC, row_id DESC
)
SELECT site_id, field, count(*) AS n_teachings,
    count(*) FILTER (regexp_matches(val, '[^\t-\r\x1c-\x1f\x85\p{Z}]')) AS n_filled,
    n_filled / n_teachings AS fill_rate
FROM teachings UNPIVOT INCLUDE NULLS (val FOR field IN (
    corso_di_studi, percorso, tipo_di_corso, anno_di_offerta, anno_di_corso,
    tipo_attivita_formativa, ambito, lingua, crediti, tipo_attivita_didattica, valutazione,
    periodo_didattico, docente_titolare, responsabili, durata, frequenza, modalita_didattica,
    settore_scientifico_disciplinare, sede, obiettivi_agenda, prerequisiti, obiettivi_formativi,
    contenuti, metodi_didattici, verifica_dell_apprendimento, altro, risorse_online, testi
))
GROUP BY site_id, field
