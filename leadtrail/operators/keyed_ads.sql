-- The delivery rows that have a name, with the key of that name.
SELECT ads.*, text_key AS ad_key FROM ads JOIN text_keys ON spelling = ad_name
