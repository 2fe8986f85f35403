-- uses: cleaned_addresses
WITH towns (town, town_state) AS (
    -- The towns that the regional report covers. Brownsville counts in every state.
    VALUES ('Concord', 'KY'), ('Georgetown', 'KY'), ('Ashland', 'KY'), ('Oakland', 'CA'),
        ('Pleasant Hill', 'CA'), ('Arlington', 'TX'), ('Brownsville', NULL)
)
SELECT address_id, customer_id, city, state
FROM cleaned_addresses SEMI JOIN towns ON city = upper(town) AND (town_state IS NULL OR state = town_state)
