-- Seller dimension: sales people with an employee row, one row per address.
SELECT sp.entity_id AS seller_id,
       e.first_name || ' ' || e.last_name AS full_name,
       a.address_id AS city_id,
       CAST(coalesce(sp.territory_id, -1) AS BIGINT) AS territory_id,
       CASE lower(rtrim(e.job_title))
            WHEN 'sales representative' THEN 'Representante de Ventas'
            WHEN 'north american sales manager' THEN 'Gerente de Ventas en América del Norte'
            WHEN 'pacific sales manager' THEN 'Gerente de Ventas del Pacífico'
            WHEN 'european sales manager' THEN 'Gerente de Ventas de Europa'
            ELSE 'No aplica' END AS job_title,
       CASE WHEN e.salaried THEN 'Asalariado' ELSE 'No Asalariado' END AS contract_type,
       TRY_CAST(round(coalesce(sp.commission_pct, 0), 2) AS DECIMAL(5,2)) AS commission_pct,
       e.person_type,
       CASE lower(rtrim(e.gender)) WHEN 'm' THEN 'Masculino' WHEN 'f' THEN 'Femenino'
            ELSE 'No especificado' END AS gender
FROM sales_person sp
JOIN employee e ON e.entity_id = sp.entity_id
JOIN entity_address a ON a.entity_id = sp.entity_id
