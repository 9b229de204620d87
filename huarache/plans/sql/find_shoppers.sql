-- A scan of all names and addresses for each term.
WITH plain AS (SELECT DISTINCT shopper_id,
    regexp_replace(lower(strip_accents(array_to_string(list_filter([first_name, surname1, surname2], lambda x: regexp_matches(x, '\S')), ' '))), '\s+', ' ', 'g') AS name,
    regexp_replace(lower(strip_accents(address.street)), '\s+', ' ', 'g') AS street,
    regexp_replace(lower(strip_accents(address.neighbourhood)), '\s+', ' ', 'g') AS neighbourhood FROM shoppers),
f AS (SELECT term, shopper_id, COALESCE(contains(trim(name), strip_accents(term)), FALSE) AS in_name,
             COALESCE(contains(street, strip_accents(term)), FALSE) OR COALESCE(contains(neighbourhood, strip_accents(term)), FALSE) AS in_address
      FROM plain, (VALUES ('mari'), ('lú'), ('o gen'), ('calle sa'), ('norte')) w(term))
SELECT * FROM f WHERE in_name OR in_address
