"""Fields and label synonyms, defined independently of the library to expose errors in either."""

# Fields in output order, with the canonical labels that map to each.
_LABEL_VARIANTS_TEXT = """
    corso_di_studi: corso di studi
    percorso: percorso
    tipo_di_corso: tipo di corso
    anno_di_offerta: anno di offerta
    anno_di_corso: anno di corso
    tipo_attivita_formativa: tipo attivita formativa
    ambito: ambito
    lingua: lingua
    crediti: crediti, crediti cfu, cfu
    tipo_attivita_didattica: tipo attivita didattica
    valutazione: valutazione
    periodo_didattico: periodo didattico
    docente_titolare: docente titolare, docenti
    responsabili: responsabili
    durata: durata
    frequenza: frequenza
    modalita_didattica: modalita didattica, modalita dell insegnamento
    settore_scientifico_disciplinare: settore scientifico disciplinare
    sede: sede
    obiettivi_agenda: obiettivi agenda
    prerequisiti: prerequisiti
    obiettivi_formativi: obiettivi formativi, obiettivi del modulo, obiettivi dell insegnamento
    obiettivi_formativi: obiettivi insegnamento, obiettivi specifici
    contenuti: contenuti, contenuti del modulo, contenuto del modulo, programma del corso
    metodi_didattici: metodi didattici, metodologia didattica
    verifica_dell_apprendimento: verifica dell apprendimento, valutazione dell apprendimento
    altro: altro
    risorse_online: risorse online
    testi: testi, testi d esame, testi esame, testi di esame
"""
_LABEL_VARIANT_ENTRIES = [
    line.strip().split(": ") for line in _LABEL_VARIANTS_TEXT.strip().splitlines()
]

SYNONYMS = {
    label: field
    for field, labels in _LABEL_VARIANT_ENTRIES
    for label in labels.split(", ")
}
FIELDS = tuple(dict.fromkeys(SYNONYMS.values()))
SYNONYMS_WITH_APOSTROPHES = SYNONYMS | {
    label.replace("dell ", "dell").replace(" d ", " d"): field
    for label, field in SYNONYMS.items()
}
GENERAL_SECTION = "Informazioni generali"
CREDIT_SECTIONS = tuple(
    GENERAL_SECTION + suffix for suffix in ("", "  del modulo", " del modulo")
)
NO_SECTIONS_ERROR = "Elementi 'dd+ dt' non trovati entro 1s"
