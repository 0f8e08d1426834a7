-- Every teaching line, with empty texts as null.
SELECT row_id, id_insegnamento, id_corso, title,
    CASE WHEN regexp_full_match(cfu, '[0-9]{1,9}(\.0)?') THEN split_part(cfu, '.', 1)::INT END
    AS cfu,
    source_url, corso_di_studi, percorso, tipo_di_corso, anno_di_offerta, anno_di_corso,
    tipo_attivita_formativa, ambito, lingua, crediti, tipo_attivita_didattica, valutazione,
    periodo_didattico, docente_titolare, responsabili, durata, frequenza, modalita_didattica,
    settore_scientifico_disciplinare, sede, obiettivi_agenda, prerequisiti, obiettivi_formativi,
    contenuti, metodi_didattici, verifica_dell_apprendimento, altro, risorse_online, testi,
    error
FROM (
    SELECT row_id,
        nullif(COLUMNS(* EXCLUDE (row_id, site_id, run_id, flush_no, written_at)), '') AS "\0"
    FROM teaching_exports
)
