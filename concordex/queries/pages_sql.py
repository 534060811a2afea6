"""DuckDB SQL equivalents of the queries in :mod:`concordex.queries.pages`."""


def _apply_regex_rules(text_expr: str, *rules: tuple[str, str]) -> str:
    for pattern, replacement in rules:
        text_expr = f"regexp_replace({text_expr}, '{pattern}', '{replacement}', 'g')"
    return text_expr


_COMMENT = (r"<!--[\s\S]*?-->", "")
_FOOTNOTES = ((r"<ref[^<>]*/>", ""), (r"<ref[^<>]*>[^<]*</ref>", ""))
_TEMPLATE = (r"\{\{[^{}]*\}\}", "")
_OTHER_MARKUP = (
    (r"\{\|[\s\S]*?\|\}", ""),
    (
        r"\[\[(Datei|File|Image|Bild|Kategorie|Category):([^\[\]]|\[\[[^\[\]]*\]\])*\]\]",
        "",
    ),
    (r"\[\[[^\[\]|]*\|([^\[\]|]*)\]\]", r"\1"),
    (r"\[\[([^\[\]|]*)\]\]", r"\1"),
    (r"\[https?://[^\s\]]+\s+([^\]]*)\]", r"\1"),
    ("''{2,5}", ""),
    (r"(^|\n)={2,6} *([^=\n]+?) *={2,6}", r"\1\2"),
    (r"<[^<>]+>", ""),
)

ARTICLE_WIKITEXTS = """
    SELECT id AS doc_id, title, coalesce(revision.text._value, '') AS wikitext FROM wiki_pages WHERE ns = 0"""

NAMESPACE_PROFILE = """
    SELECT coalesce(p.ns, d.ns) AS ns, d.ns IS NOT NULL AS is_declared, ns_name, count(id) AS n_pages,
        count(redirect) AS n_redirects, count(id) FILTER (coalesce(revision.text._value, '') = '') AS n_empty,
        coalesce(sum(length(revision.text._value)), 0)::BIGINT AS n_chars, max(revision.saved_at) AS last_saved_at
    FROM wiki_pages p FULL JOIN wiki_namespaces d ON p.ns = d.ns GROUP BY ALL"""

DISPLAY_TEXTS = f"""
    WITH RECURSIVE passes AS (
        SELECT doc_id, {_apply_regex_rules("wikitext", _COMMENT, *_FOOTNOTES)} AS markup FROM ({ARTICLE_WIKITEXTS})
        UNION ALL
        SELECT doc_id, {_apply_regex_rules("markup", _TEMPLATE)} FROM passes WHERE regexp_matches(markup, '{_TEMPLATE[0]}'))
    SELECT doc_id, {_apply_regex_rules("markup", *_OTHER_MARKUP)} AS text
    FROM passes WHERE NOT regexp_matches(markup, '{_TEMPLATE[0]}')"""

_MARKERS = "['{{', '}}', '[[', ']]', '{|', '|}', '<!--', '&nbsp;']"
MARKUP_RESIDUE = f"""
    SELECT doc_id, marker, len(string_split(text, marker)) - 1 AS n_hits, (instr(text, marker) - 1)::INT AS first_char
    FROM (SELECT *, unnest({_MARKERS}) AS marker FROM ({DISPLAY_TEXTS})) WHERE contains(text, marker)"""

DUMP_STORE_DIFFERENCES = f"""
    WITH page AS (FROM ({DISPLAY_TEXTS}) JOIN ({ARTICLE_WIKITEXTS}) USING (doc_id))
    SELECT coalesce(a.doc_id, p.doc_id) AS doc_id,
        CASE WHEN a.doc_id IS NULL THEN 'new' WHEN p.doc_id IS NULL THEN 'absent'
            WHEN coalesce(a.text, '') <> p.text THEN 'edited' WHEN coalesce(a.title, '') <> p.title THEN 'renamed'
            ELSE 'same' END AS status,
        CASE WHEN a.doc_id IS NOT NULL THEN length(coalesce(a.text, '')) END AS old_chars, length(p.text) AS new_chars
    FROM articles a FULL JOIN page p ON a.doc_id = p.doc_id"""

LINK_COUNTS = rf"""
    WITH link AS (
        SELECT doc_id, unnest(regexp_extract_all({_apply_regex_rules("wikitext", _COMMENT)}, '\[\[([^\[\]]*)\]\]', 1)) AS inside
        FROM ({ARTICLE_WIKITEXTS})),
    named AS (SELECT doc_id, trim(replace(regexp_extract(inside, '^[^|#]*'), '_', ' '), ' ') AS name FROM link),
    counted AS (SELECT doc_id, upper(name[1]) || name[2:] AS target_title, count(*) AS n_links FROM named GROUP BY ALL)
    SELECT *, (SELECT min(id) FROM wiki_pages WHERE ns = 0 AND title = target_title) AS target_id FROM counted
    WHERE target_title <> '' AND NOT regexp_matches(target_title, '^(Datei|File|Image|Bild|Kategorie|Category):')"""

REDIRECT_TARGETS = """
    WITH RECURSIVE page AS (
        SELECT id, redirect IS NOT NULL AS goes_on,
            (SELECT min(id) FROM wiki_pages t WHERE t.ns = 0 AND t.title = p.redirect._title) AS target
        FROM wiki_pages p WHERE ns = 0),
    walk AS (
        SELECT id AS doc_id, target AS reached, [id] AS visited FROM page WHERE goes_on
        UNION ALL
        SELECT doc_id, target, list_append(visited, id) FROM walk JOIN page ON id = reached
        WHERE goes_on AND NOT list_contains(visited, id)),
    ends AS (FROM walk QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY len(visited) DESC) = 1)
    SELECT doc_id, CASE WHEN id IS NULL THEN 'broken' WHEN goes_on THEN 'loop' ELSE 'resolved' END AS outcome,
        CASE WHEN NOT goes_on THEN id END AS final_id, CASE WHEN NOT goes_on THEN len(visited)::INT END AS n_hops
    FROM ends LEFT JOIN page ON id = reached"""
