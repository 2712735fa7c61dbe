-- Each hub location with its version count and newest stored name and URL.
WITH v AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY location_hash_key ORDER BY load_timestamp DESC) AS rn,
           COUNT(*) OVER (PARTITION BY location_hash_key) AS versions
    FROM satellite_location_details
)
SELECT h.location_business_key, CAST(COALESCE(v.versions, 0) AS INTEGER) AS versions,
       v.location_name, v.location_url, v.load_timestamp
FROM hub_location h LEFT JOIN v ON h.location_hash_key = v.location_hash_key AND v.rn = 1
