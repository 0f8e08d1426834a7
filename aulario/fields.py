"""Teaching record schema: its fixed fields and the source labels that map to them."""

# The 28 fields of a teaching, in their fixed order: column name -> heading in exported files.
FIELD_HEADINGS = {
    "corso_di_studi": "Corso di studi",
    "percorso": "Percorso",
    "tipo_di_corso": "Tipo di corso",
    "anno_di_offerta": "Anno di offerta",
    "anno_di_corso": "Anno di corso",
    "tipo_attivita_formativa": "Tipo Attività Formativa",
    "ambito": "Ambito",
    "lingua": "Lingua",
    "crediti": "Crediti",
    "tipo_attivita_didattica": "Tipo attività didattica",
    "valutazione": "Valutazione",
    "periodo_didattico": "Periodo didattico",
    "docente_titolare": "Docente titolare",
    "responsabili": "Responsabili",
    "durata": "Durata",
    "frequenza": "Frequenza",
    "modalita_didattica": "Modalità didattica",
    "settore_scientifico_disciplinare": "Settore scientifico disciplinare",
    "sede": "Sede",
    "obiettivi_agenda": "Obiettivi agenda",
    "prerequisiti": "Prerequisiti",
    "obiettivi_formativi": "Obiettivi formativi",
    "contenuti": "Contenuti",
    "metodi_didattici": "Metodi didattici",
    "verifica_dell_apprendimento": "Verifica dell'apprendimento",
    "altro": "Altro",
    "risorse_online": "Risorse online",
    "testi": "Testi",
}
FIELDS = tuple(FIELD_HEADINGS)

# Canonical label -> field. Each field matches its own name; the rest are site-specific variants.
SYNONYMS = {field.replace("_", " "): field for field in FIELDS} | {
    "crediti cfu": "crediti",
    "cfu": "crediti",
    "docenti": "docente_titolare",
    "modalita dell insegnamento": "modalita_didattica",
    "obiettivi del modulo": "obiettivi_formativi",
    "obiettivi dell insegnamento": "obiettivi_formativi",
    "obiettivi insegnamento": "obiettivi_formativi",
    "obiettivi specifici": "obiettivi_formativi",
    "contenuti del modulo": "contenuti",
    "contenuto del modulo": "contenuti",
    "programma del corso": "contenuti",
    "metodologia didattica": "metodi_didattici",
    "valutazione dell apprendimento": "verifica_dell_apprendimento",
    "testi d esame": "testi",
    "testi esame": "testi",
    "testi di esame": "testi",
}

# Canonicalization strips apostrophes, so "Testi d'esame" does not match "testi d esame" above.
# This extended mapping also includes the resulting concatenated spellings.
SYNONYMS_WITH_APOSTROPHES = SYNONYMS | {
    "modalita dellinsegnamento": "modalita_didattica",
    "obiettivi dellinsegnamento": "obiettivi_formativi",
    "verifica dellapprendimento": "verifica_dell_apprendimento",
    "valutazione dellapprendimento": "verifica_dell_apprendimento",
    "testi desame": "testi",
}

# Section headers and labels used to look up a teaching's credits, in priority order.
GENERAL_SECTION = "Informazioni generali"
CREDIT_SECTIONS = (
    GENERAL_SECTION,
    "Informazioni generali  del modulo",
    "Informazioni generali del modulo",
)
CREDIT_LABELS = ("Crediti", "Crediti ")

# Downstream consumers match on these exact strings.
NO_PROGRAMME_PLACEHOLDER = "NON TROVATO"
NO_SECTIONS_ERROR = "Elementi 'dd+ dt' non trovati entro 1s"
UNKNOWN_ERROR = "Unknown error"
