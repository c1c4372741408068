-- Every distinct text that may need repair: as delivered, tidied, and tidied and repaired.
WITH texts AS (
    SELECT unnest([cuenta, indcarabo, desmovefec, tipoper, observac, tipprod]) AS raw
    FROM raw_movements
    UNION
    SELECT profesion FROM raw_accounts
), tidy AS (
    SELECT raw, trim(regexp_replace(raw, '[\pZ\t-\r\x1C-\x1F\x85]+', ' ', 'g'), ' ') AS tidied
    FROM texts
), encoded AS (
    -- The Windows-1252 characters for the bytes 0x80 to 0x9F, with a dot where there is none.
    SELECT *, list_transform(string_split(tidied, ''), lambda c: CASE
        WHEN ord(c) < 128 OR ord(c) BETWEEN 160 AND 255 THEN ord(c)
        ELSE 127 + nullif(instr('€.‚ƒ„…†‡ˆ‰Š‹Œ.Ž..‘’“”•–—˜™š›œ.žŸ', c), 0)
    END) AS bytes
    FROM tidy
)
SELECT raw, tidied, coalesce(CASE
    WHEN strlen(tidied) > length(tidied) AND list_count(bytes) = len(bytes)
    THEN try(decode(unhex(array_to_string(list_transform(bytes, lambda b: printf('%02x', b)), ''))))
END, tidied) AS repaired
FROM encoded
