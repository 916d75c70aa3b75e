-- Calendar 2011-01-01 to 2014-12-31 with Spanish captions.
WITH days AS (
    SELECT CAST(d AS DATE) AS full_date
    FROM generate_series(DATE '2011-01-01', DATE '2014-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id,
       full_date,
       CAST(year(full_date) AS INTEGER) AS year,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre',
        'Noviembre','Diciembre'][month(full_date)] AS month_name,
       CAST(month(full_date) AS INTEGER) AS month,
       CAST(quarter(full_date) AS INTEGER) AS quarter,
       ['1er Trimestre','2do Trimestre','3er Trimestre','4to Trimestre'][quarter(full_date)] AS quarter_name,
       CASE WHEN month(full_date) <= 6 THEN '1er Semestre' ELSE '2do Semestre' END AS semester_name,
       CAST(day(full_date) AS INTEGER) AS day,
       ['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo'][isodow(full_date)] AS day_name
FROM days
