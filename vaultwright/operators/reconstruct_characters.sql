-- The ten reconstructed rows with the lowest ids, ties broken on the other columns.
SELECT hc.character_business_key AS character_id, scd.character_name, scd.status, scd.gender,
       hs.species_business_key AS species, hlo.location_business_key AS origin_location,
       hlc.location_business_key AS current_location
FROM hub_character hc
JOIN satellite_character_details scd ON hc.character_hash_key = scd.character_hash_key
LEFT JOIN link_character_species lcs ON hc.character_hash_key = lcs.character_hash_key
LEFT JOIN hub_species hs ON lcs.species_hash_key = hs.species_hash_key
LEFT JOIN link_character_origin lco ON hc.character_hash_key = lco.character_hash_key
LEFT JOIN hub_location hlo ON lco.location_hash_key = hlo.location_hash_key
LEFT JOIN link_character_current_location lccl ON hc.character_hash_key = lccl.character_hash_key
LEFT JOIN hub_location hlc ON lccl.location_hash_key = hlc.location_hash_key
ORDER BY character_id NULLS LAST, character_name NULLS LAST, status NULLS LAST, gender NULLS LAST,
         species NULLS LAST, origin_location NULLS LAST, current_location NULLS LAST
LIMIT 10
