-- Product dimension with production type, colour caption and defaulted size.
SELECT product_id, name, product_number,
       CASE WHEN make_flag THEN 'Fabricado' ELSE 'Comprado' END AS production_type,
       CASE lower(rtrim(color))
            WHEN 'black' THEN 'Negro' WHEN 'blue' THEN 'Azul' WHEN 'grey' THEN 'Gris'
            WHEN 'red' THEN 'Rojo' WHEN 'white' THEN 'Blanco' WHEN 'yellow' THEN 'Amarillo'
            WHEN 'silver' THEN 'Plateado' WHEN 'silver/black' THEN 'Plateado/Negro'
            WHEN 'multi' THEN 'Multicolor' ELSE 'Sin color definido' END AS color,
       CASE WHEN size IS NULL OR trim(size) = '' THEN 'Producto sin variación de tamaño' ELSE size END AS size
FROM product
