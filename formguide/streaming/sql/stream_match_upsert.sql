-- However the pages land, the store ends up as the batch merge leaves it.
FROM {{match_store_merge}}
