"""Command-line entry point: `python -m strandline -I reads/ -NI 8 -D index/ -ND 4 -O hits/`"""

from strandline.plans.command_line import main

if __name__ == "__main__":
    main()
