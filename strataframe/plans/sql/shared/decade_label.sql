'(' || if(yearbuilt <= 1920, 0, ${decade_end} - 10) || ', ' || ${decade_end} || ']'
