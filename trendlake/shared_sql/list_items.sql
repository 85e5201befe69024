-- Every item of every category list, with the value of an all-digit id.
SELECT file_name, item.kind, item.etag, item.id,
    item.snippet.channelid AS snippet_channelid,
    item.snippet.title AS snippet_title,
    item.snippet.assignable AS snippet_assignable,
    CASE WHEN regexp_full_match(item.id, '[0-9]+') THEN TRY_CAST(item.id AS BIGINT) END AS category_id
FROM (SELECT file_name, unnest(items) AS item FROM category_lists)
