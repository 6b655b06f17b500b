-- Each page's payload, and whether it is stored or refers to the largest page with the same one.
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
       if(original > page_id, 'revisit', 'response') AS record_type, if(original > page_id, original, NULL) AS refers_to
FROM (SELECT *, if(strlen(html) >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS original
      FROM (SELECT page_id, coalesce(html, '') AS html FROM pages))
