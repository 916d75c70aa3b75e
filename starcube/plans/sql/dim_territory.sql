-- Territory dimension with Spanish captions; unmatched values kept as read.
SELECT territory_id,
       CASE lower(rtrim(name))
            WHEN 'northwest' THEN 'Noroeste' WHEN 'northeast' THEN 'Noreste' WHEN 'central' THEN 'Centro'
            WHEN 'southwest' THEN 'Suroeste' WHEN 'southeast' THEN 'Sureste' WHEN 'canada' THEN 'Canadá'
            WHEN 'france' THEN 'Francia' WHEN 'germany' THEN 'Alemania' WHEN 'australia' THEN 'Australia'
            WHEN 'united kingdom' THEN 'Reino Unido' ELSE name END AS name,
       CASE lower(rtrim(group_name))
            WHEN 'north america' THEN 'América del Norte' WHEN 'europe' THEN 'Europa'
            WHEN 'pacific' THEN 'Pacífico' ELSE group_name END AS group_name,
       CASE lower(rtrim(country_code))
            WHEN 'us' THEN 'Estados Unidos' WHEN 'ca' THEN 'Canadá' WHEN 'fr' THEN 'Francia'
            WHEN 'de' THEN 'Alemania' WHEN 'gb' THEN 'Reino Unido' WHEN 'au' THEN 'Australia'
            ELSE country_code END AS country,
       country_code AS region
FROM sales_territory
