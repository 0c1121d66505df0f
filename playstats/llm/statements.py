"""Reference DuckDB SQL for selected corpus queries, used to compute expected results in tests.

The queries read each table through a view of the same name and assume unique, non-null ids.
"""

# Compares all pairs of vectors, so it also serves as ground truth for the index's recall.
EMBEDDING_GROUPS_SQL = """
with recursive usable as (
    select vec_id, embedding::double[] as vector from embeddings
    where len(list_filter(embedding, lambda part: isfinite(part))) = len(embedding)
        and len(list_filter(embedding, lambda part: part != 0)) > 0
), links as materialized (
    select one.vec_id, other.vec_id as partner
    from usable one join usable other on len(one.vector) = len(other.vector)
    where one.vec_id != other.vec_id and list_cosine_similarity(one.vector, other.vector) >= 0.9
), reachable as (
    select vec_id, vec_id as partner from embeddings
    union
    select reachable.vec_id, links.partner from reachable join links on links.vec_id = reachable.partner
)
select
    vec_id,
    (select count(*) from links where links.vec_id = reachable.vec_id) as n_links,
    min(partner) as component_id,
    vec_id = min(partner) as kept
from reachable group by vec_id
"""

# A response consists of an 87-byte HTTP header, 8,192-byte chunks (each with a size line and a trailing CRLF),
# and a 5-byte terminator. It is split into 16,384-byte segments.
PAGE_ARCHIVES_SQL = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest
    from pages
), records as (
    select *,
        if(payload_bytes >= 100, nullif(min(page_id) over (partition by payload_digest), page_id), null) as refers_to,
        payload_bytes % 8192 as last_chunk,
        8 * (payload_bytes // 8192) + if(last_chunk > 0, len(format('{:x}', last_chunk)) + 4, 0) as framing
    from payloads
)
select
    page_id, payload_bytes, payload_digest,
    if(refers_to is null, 'response', 'revisit') as record_type,
    refers_to,
    if(refers_to is null, ceil((87 + payload_bytes + framing + 5) / 16384), 1)::int as segments
from records
"""

# The `secret_findings` columns that depend only on regex matches. Assignments are matched with A-Z lowercased.
PATTERN_SECRETS_SQL = r"""
with patterns(rank, kind, regex, value_group, min_value) as (
    values
        (1, 'assign', '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2, 6),
        (2, 'access', 'AKIA[A-Z0-9]+', 0, 20),
        (3, 'hex', '[0-9a-f]+', 0, 24)
), searches as (
    select doc_id, patterns.*,
        if(rank = 1, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), text) as searched,
        regexp_extract_all(searched, regex) as matches
    from (select doc_id, text from documents), patterns
), steps as (
    select doc_id, rank, kind, min_value,
        generate_subscripts(matches, 1) as place,
        len(unnest(regexp_split_to_array(searched, regex))) + len(unnest(matches)) as step,
        len(unnest(matches)) as size,
        len(unnest(regexp_extract_all(searched, regex, value_group))) as value_size
    from searches
), spans as (
    select *, sum(step) over (partition by doc_id, kind order by place) as stop
    from steps qualify value_size >= min_value
)
select
    doc_id,
    count(*) filter (kind = 'assign') as n_assign,
    count(*) filter (kind = 'access') as n_access,
    count(*) filter (kind = 'hex') as n_hex,
    sha256(coalesce(string_agg(kind || ':' || stop - size || ':' || stop, ',' order by stop - size, rank), ''))
        as base_sha256
from (select doc_id from documents) left join spans using (doc_id) group by doc_id
"""
