SELECT id,
       ${decade_label} AS decade,
       CAST((${decade_end} - 1910) // 10 AS INTEGER) AS decade_no,
       ${garage_label} AS garage_bin,
       list_position(['(0, 136]', '(136, 428]', '(428, 567]', '(567, 5000]'], garage_bin)
           AS garage_no
FROM (${properties})
